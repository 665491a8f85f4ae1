"""Keeping tables current from the order feed and the line feed, in batches or as streams."""
