"""Generate eight-sheet mapping documents from uploaded stored procedures and model responses."""
