"""Product ingestion and search result reports."""
