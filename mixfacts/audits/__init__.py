"""Data quality reports on feeds, mappings and budgets: dropped rows, duplicates, unspent funds."""
