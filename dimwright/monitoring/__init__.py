"""Reports over the execution log of scheduled loads."""
