"""Workflows that update a store, shared by batch jobs, streaming jobs and the CLI."""
