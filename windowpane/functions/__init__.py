"""Column expressions: payload decoding, JSON acceptance, scoring, windows."""
