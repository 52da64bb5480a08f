"""Multi-athlete endurance-training analytics on PySpark."""
