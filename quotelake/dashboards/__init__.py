"""Datasets for the main dashboard (asset comparison) and the detail dashboard (single-asset history)."""
