"""Logical plans for the warehouse models: two staging models, three dimensions and three fact tables."""
