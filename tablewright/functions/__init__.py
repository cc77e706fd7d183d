"""Column expressions shared by the jobs: version order, code cleaning and
text-to-number parsing."""
