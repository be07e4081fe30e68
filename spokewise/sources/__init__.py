"""I/O for input tables, polls, configurations, exports, the store and scratch space."""
