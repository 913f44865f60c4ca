"""Schema definitions, plus readers and writers for tables, CSV files and fitted state."""
