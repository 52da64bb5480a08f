"""Activity KPIs, lists and totals."""
