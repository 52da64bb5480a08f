"""Skew-resistant DataFrame operators that Spark lacks; each key's rows are spread across tasks."""
