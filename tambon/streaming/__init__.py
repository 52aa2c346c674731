"""Structured Streaming jobs with ledger-backed exactly-once sinks, and late-row detection."""
