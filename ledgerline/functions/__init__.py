"""Column expressions shared by the jobs: money arithmetic, rounding, name keys."""
