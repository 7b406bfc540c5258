"""I/O for tables, raw CSV deliveries, the evaluation report and scratch space."""
