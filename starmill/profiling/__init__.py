"""Exact and approximate profiling of the ratings, the catalog and the audience."""
