"""Column expressions: text normalization, strict parsing, UTC dates and times, JSON row images, geometry."""
