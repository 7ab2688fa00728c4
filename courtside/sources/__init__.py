"""Readers and writers for the project's tables."""

from courtside.sources.tables import read_input, read_inputs

__all__ = ["read_input", "read_inputs"]
