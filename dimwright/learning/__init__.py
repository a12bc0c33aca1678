"""Machine learning models trained on the customer tables and the execution log."""
