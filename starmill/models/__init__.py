"""Models trained on the ratings and on the feature tables."""
