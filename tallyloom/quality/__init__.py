"""Data quality checks and reconciliations for the sources, warehouse and marts."""
