"""End-to-end tests that compare job output with independent reference implementations."""
