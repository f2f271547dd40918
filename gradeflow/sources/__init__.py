"""Input readers, table storage and export writers."""
