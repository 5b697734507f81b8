"""Fuzzy name matching and entity resolution."""
