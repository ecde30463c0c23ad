"""The gold layer: a star schema of snapshot facts with an asset dimension and a time dimension."""
