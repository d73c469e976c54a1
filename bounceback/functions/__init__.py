"""Column expressions and scalar helpers shared across jobs."""
