"""Data profiling for tables, columns and mapping rules."""
