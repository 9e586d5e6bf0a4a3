"""Read-only player reports built on the curated tables and the game log."""
