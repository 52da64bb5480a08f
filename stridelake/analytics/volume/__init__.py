"""Running distance: per sample, per day, and per week and speed zone."""
