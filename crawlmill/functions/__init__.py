"""Shared column expressions for consistent handling of URLs, fetches and text fields."""
