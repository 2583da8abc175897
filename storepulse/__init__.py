"""Bronze, silver and gold tables, checks and reports for retail orders with sensor readings."""

__version__ = "0.1.0"
