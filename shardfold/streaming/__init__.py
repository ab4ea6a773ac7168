"""Structured Streaming versions of staging, dedup and counting."""
