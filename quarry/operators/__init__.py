"""DataFrame-in, DataFrame-out operators.  They know nothing about where tables are stored."""
