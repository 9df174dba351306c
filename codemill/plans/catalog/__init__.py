"""Lookup tables for code descriptions, attributes, classifications and related codes."""
