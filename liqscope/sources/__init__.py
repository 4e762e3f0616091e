"""Readers and writers: declared schemas for the raw inputs and the published tables."""
