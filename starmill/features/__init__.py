"""User and movie features: full builds, point-in-time history and incremental refreshes."""
