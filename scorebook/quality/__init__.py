"""Data quality checks for invalid values, stale loads and missing deliveries."""
