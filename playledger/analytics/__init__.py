"""Market analytics: sales by publisher, game, region and year, and the relationship between scores and sales."""
