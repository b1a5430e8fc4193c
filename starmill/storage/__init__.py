"""Shared storage utilities: paths, scratch directories and tables with atomic commits."""
