"""Per-workout analytics: laps, efforts, intervals and traces."""
