"""Scans of the complaint-system tables and exports with declared schemas."""
