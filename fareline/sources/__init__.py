"""Scans, catalog registration and writers."""
