"""Domain-independent DataFrame operators that tolerate data skew from hot keys."""
