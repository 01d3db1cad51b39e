"""Column expressions: text, lists and medal predicates."""
