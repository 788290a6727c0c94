"""Domain-independent DataFrame operators that tolerate heavy key skew."""
