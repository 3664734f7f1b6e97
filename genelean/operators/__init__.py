"""General-purpose operators that are robust to data skew from hot keys."""
