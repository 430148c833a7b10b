"""Storage I/O: table definitions, the warehouse directory, CSV files and scratch space."""
