"""Read-only DataFrame transformations for analysing the warehouse and staging history."""
