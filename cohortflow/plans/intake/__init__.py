"""Jobs that ingest, validate and exchange data deliveries."""
