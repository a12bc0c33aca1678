"""Column and table lineage across all mapping documents."""
