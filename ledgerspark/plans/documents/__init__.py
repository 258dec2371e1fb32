"""Data quality checks for stored JSON documents."""
