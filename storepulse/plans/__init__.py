"""The bronze, silver and gold pipeline: full refreshes and incremental merges."""
