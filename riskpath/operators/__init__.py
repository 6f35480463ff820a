"""DataFrame-in, DataFrame-out operators, generic in the tables they are given."""
