"""General-purpose DataFrame operators that handle key skew."""
