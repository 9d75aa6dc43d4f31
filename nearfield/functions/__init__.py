"""Column expressions: cells, distances, finiteness, text-line checks, calendar days."""
