"""Removal of repeated substrings with a distributed suffix array."""
