"""Statistical models fitted to fund prices and the search log."""
