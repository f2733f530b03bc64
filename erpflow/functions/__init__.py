"""Column helpers: type-aware parsers, raw-text rendering, month arithmetic, joins."""
