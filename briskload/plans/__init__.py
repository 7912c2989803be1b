"""Whole jobs composed from the operators: daily loads, backfills, audits and reports."""
