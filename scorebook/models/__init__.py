"""Rating, clustering and forecasting models fitted to game data and the curated tables."""
