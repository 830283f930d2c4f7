"""Reading and writing tables, topics and databases."""
