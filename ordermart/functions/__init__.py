"""Column expressions: strict time parsing, wall-clock day counts, labels,
blank-aware arithmetic and exact money sums."""
