"""Column expressions for dates, return calculations, name normalization and source file parsing."""
