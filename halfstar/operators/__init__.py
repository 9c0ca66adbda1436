"""DataFrame operations that do not require a fitted model."""
