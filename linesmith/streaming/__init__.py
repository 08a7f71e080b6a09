"""Structured Streaming jobs that keep results current as raw lines arrive, surviving restarts."""
