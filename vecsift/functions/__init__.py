"""Column expressions (text, vectors) and Arrow/NumPy batch helpers."""
