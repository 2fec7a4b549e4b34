"""Indicators from stored statistics API responses: decoding, loading and history."""
