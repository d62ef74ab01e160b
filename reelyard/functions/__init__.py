"""Shared column expressions for numeric parsing, monetary amounts and dates."""
