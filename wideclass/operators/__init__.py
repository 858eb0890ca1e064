"""DataFrame operators: splits, counts, feature statistics, models and metrics."""
