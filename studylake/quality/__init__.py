"""Data quality checks for the warehouse, the staging area and the run ledger."""
