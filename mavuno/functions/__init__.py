"""Column-level helpers: exact decimals, text matching, JSON metadata, dates, geometry."""
