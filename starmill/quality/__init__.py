"""Data quality checks for raw ratings, feature tables and the serving store."""
