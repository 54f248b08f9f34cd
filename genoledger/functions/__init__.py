"""Column expressions for parsing cells, ids and lists."""
