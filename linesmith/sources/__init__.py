"""Readers: raw tables with explicit schemas, and parsers that type raw lines."""
