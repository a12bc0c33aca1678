"""Data sources and sinks: Parquet, JDBC, text files and stored tables."""
