"""Test suite for spokewise."""
