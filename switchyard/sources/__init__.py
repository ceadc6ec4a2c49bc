"""Readers for the operational tables, raw export files and lookup tables."""
