"""Input readers, table storage and table maintenance."""
