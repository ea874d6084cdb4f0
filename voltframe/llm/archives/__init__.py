"""Web archive support: legacy ARC files and their conversion to WARC."""
