"""Build purchase-register postings and related reports from bank statement lines and their notes."""
