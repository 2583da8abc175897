"""Structured Streaming jobs for hub messages and incoming CSV files.

Each job starts a query and returns it. Without an `interval`, the query processes all available
data and stops; with one, such as `"1 minute"`, it keeps running. A restarted query resumes from
its checkpoint.
"""
