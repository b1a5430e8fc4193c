"""The feature store: offline snapshots for training and a key-value table for serving."""
