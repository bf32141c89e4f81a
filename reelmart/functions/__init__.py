"""Column expressions with exact semantics, independent of the session time zone and locale."""
