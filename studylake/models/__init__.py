"""Spark MLlib models trained on and applied to the warehouse tables."""
