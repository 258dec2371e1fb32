"""Bank statement ingestion, implied exchange rates and audit reports."""
