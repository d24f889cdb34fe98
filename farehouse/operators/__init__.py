"""Generic relational and graph operators, independent of the taxi domain."""
