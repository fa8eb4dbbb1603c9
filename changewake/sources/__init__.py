"""Batch and streaming readers. All use explicit schemas rather than schema inference."""
