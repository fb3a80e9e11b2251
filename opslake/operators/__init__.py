"""DataFrame transformations shared across jobs. Each preserves parallelism under heavy key skew."""
