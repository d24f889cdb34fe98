"""Column expressions shared by all layers: parsing, timestamp arithmetic, code lookups, measures and keys."""
