"""Structured Streaming jobs that keep tables up to date as flows and shop requests arrive."""
