"""Idempotent writers that can be retried without losing or duplicating rows."""
