"""Table schemas and dimension definitions shared by all jobs."""
