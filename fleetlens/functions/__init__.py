"""Column expressions shared by the jobs: text parsing, clocks and geodesy."""
