"""Readers with declared schemas for topic records and the stored tables."""
