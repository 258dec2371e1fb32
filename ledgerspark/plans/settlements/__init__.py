"""Merge stored receivables and payables reports into the settlement report and analyse them."""
