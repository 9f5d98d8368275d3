"""Typed table loading and idempotent writers."""
