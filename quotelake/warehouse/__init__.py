"""Warehouse layer: the star schema as catalog tables with fixed, uppercase columns for reporting tools to query."""
