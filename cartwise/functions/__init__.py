"""Column expressions: model scores, single-precision storage and export rounding."""
