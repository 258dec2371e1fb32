"""Migration of accounting data from schemas with different names and data types."""
