"""Training load from heart rate: per activity, per day and as trends."""
