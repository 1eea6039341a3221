"""Readers, writers and shared storage for intermediate tables."""
