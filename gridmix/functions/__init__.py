"""Column expressions: cleaning raw cells, time handling and carbon arithmetic."""
