"""Column expressions and utilities shared by the operators."""
