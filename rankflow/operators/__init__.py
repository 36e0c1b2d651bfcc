"""Graph operators and the iterated ranking engine."""
