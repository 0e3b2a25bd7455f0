"""Relational building blocks shared by the queries."""
