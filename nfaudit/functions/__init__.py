"""Column-level helpers: money arithmetic, code labels and issue dates."""
