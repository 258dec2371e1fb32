"""Generic DataFrame operators that tolerate key skew and contain no accounting logic."""
