"""Similar movies, similar users and recommendations that need no trained model."""
