"""Test data and single-machine reference implementations for validating the Spark jobs."""
