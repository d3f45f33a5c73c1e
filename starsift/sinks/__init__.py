"""Writers for CSV and JSON files, atomically committed tables and relational databases."""
