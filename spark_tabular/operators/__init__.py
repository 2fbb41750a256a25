"""DataFrame operators: projections, fills, statistics, encoders, models, metrics."""
