"""Audits of records dropped, modified or double-counted during loading, cleaning and joining."""
