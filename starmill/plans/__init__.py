"""End-to-end jobs that read input files and write to a feature store or a report directory."""
