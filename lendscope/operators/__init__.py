"""Relational building blocks composed by the reports and checks."""
