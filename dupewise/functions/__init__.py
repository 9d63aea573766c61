"""Column expressions shared by the operators: paths, number text, times and digests."""
