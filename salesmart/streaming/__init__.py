"""Structured Streaming loads of ledger rows as they land."""
