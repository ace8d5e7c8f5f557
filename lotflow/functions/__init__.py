"""Column expressions: key comparison, wall-clock arithmetic and event predicates."""
