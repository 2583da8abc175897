"""Data quality checks for validating loads and reconciling layers."""
