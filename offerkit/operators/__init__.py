"""DataFrame operators: preferences, splits, scoring, ranking, ALS and rank selection."""
