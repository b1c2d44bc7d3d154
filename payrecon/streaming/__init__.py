"""Streaming versions of the reconciliation jobs."""
