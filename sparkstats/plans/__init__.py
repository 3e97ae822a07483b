"""Whole jobs over the project's tables, and one function per named query."""
