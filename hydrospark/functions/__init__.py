"""Native Column expressions: missing values, ids, units, time rounding and
statistical helpers."""
