"""Feature tables, a feature store, profiling and recommendations for movie ratings, on Spark."""

__version__ = "0.1.0"
