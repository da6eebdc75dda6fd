"""Raw tables, sinks and their schemas."""
