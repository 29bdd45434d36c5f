"""Jobs that ingest project data from the project system's API."""
