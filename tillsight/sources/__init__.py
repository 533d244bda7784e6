"""Reading inputs and storing results: declared schemas, CSV files and stage tables."""
