"""Storage layer: the staging area, the warehouse and scratch space, all backed by plain Parquet."""
