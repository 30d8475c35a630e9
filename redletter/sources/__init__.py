"""I/O for input tables, CSV files, lake zones, the warehouse and updatable tables."""
