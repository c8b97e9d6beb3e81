"""Column expressions: exact amounts, wall-clock times, labels and the trip id."""
