"""Jobs that write stored tables: staging ingestion, warehouse loading and export."""
