"""Persistent tables with idempotent, crash-safe incremental batch updates."""
