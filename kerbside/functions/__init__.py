"""Column expressions for parsing and formatting numbers, timestamps, text, documents, images and geometries."""
