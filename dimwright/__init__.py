"""Load, validate and document Type 1 warehouse dimensions with PySpark."""

__version__ = "0.1.0"
