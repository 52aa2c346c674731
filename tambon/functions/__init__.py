"""Column expressions shared by the jobs: time, exact ratios and row keys."""
