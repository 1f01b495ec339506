"""DataFrame operators: features, splits, models, metrics, shares, texture."""
