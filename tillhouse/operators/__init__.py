"""Domain-independent DataFrame operators that stay parallel regardless of key skew."""
