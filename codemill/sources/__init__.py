"""Readers for stored tables, xlsx workbooks and databases."""
