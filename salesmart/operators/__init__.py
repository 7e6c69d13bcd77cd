"""DataFrame-in, DataFrame-out operators of the sales mart."""
