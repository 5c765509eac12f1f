"""Per-key metrics (one value per id, with a default) and their SQL forms."""
