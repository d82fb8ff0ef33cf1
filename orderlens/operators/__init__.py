"""Distributed operators Spark has no single built-in for: exact global ranks,
one-pass heavy hitters and approximate quartile cuts."""
