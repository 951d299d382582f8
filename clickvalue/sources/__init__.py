"""Reading and writing tables, CSV files and intermediate results."""
