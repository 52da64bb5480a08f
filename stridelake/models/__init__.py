"""Models fitted on the store to impute missing data and estimate each athlete's physiology."""
