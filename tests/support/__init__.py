"""Shared test helpers: table builders, assertions and pure-Python reference implementations."""
