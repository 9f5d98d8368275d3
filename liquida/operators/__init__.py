"""Reusable DataFrame operators: lookups, numbering, de-duplication, checks, change feeds."""
