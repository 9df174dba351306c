"""Data quality checks and profiling for validating a release."""
