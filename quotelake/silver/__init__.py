"""Silver layer: typed and cleaned snapshots, stored as one table per daily run, and their data quality reports."""
