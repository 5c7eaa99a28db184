"""Jobs that update stored tables: ingestion, corrections, roster moves and final scores."""
