"""Generic DataFrame operators, and jobs that run individual pipeline steps in isolation."""
