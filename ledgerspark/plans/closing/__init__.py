"""Month-end close orchestration and the store for published reports."""
