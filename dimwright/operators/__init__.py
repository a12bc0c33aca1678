"""DataFrame operators: the SCD Type 1 merge, constraints and skew-safe building blocks."""
