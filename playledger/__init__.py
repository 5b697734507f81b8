"""A video game data warehouse on Spark that loads sales exports and catalogue crawls into a validated star schema."""

__version__ = "0.1.0"
