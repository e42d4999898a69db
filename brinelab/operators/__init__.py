"""DataFrame-in, DataFrame-out operators that work on any keyed table."""
