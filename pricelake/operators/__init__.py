"""DataFrame-in, DataFrame-out operators of the price-series domain."""
