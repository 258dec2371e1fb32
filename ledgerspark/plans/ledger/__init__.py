"""Charts of accounts, their mappings and trial balances, and the thin-capitalisation report built from them."""
