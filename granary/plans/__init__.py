"""Whole jobs built from the operators: the download plan, daily and catch-up runs, ledger queries."""
