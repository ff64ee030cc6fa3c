"""Composed reports built from the operators."""
