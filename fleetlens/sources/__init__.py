"""Readers of the feed, query and answer tables and the typed views over them."""
