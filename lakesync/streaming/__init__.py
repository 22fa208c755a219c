"""Exactly-once streaming loads of landed files."""
