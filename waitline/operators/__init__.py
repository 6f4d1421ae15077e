"""DataFrame -> DataFrame operators: ingest, staging, marts, reports, analysis."""
