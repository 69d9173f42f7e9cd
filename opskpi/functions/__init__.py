"""Column expressions: parsing, rounding and classification rules as native Spark functions."""
