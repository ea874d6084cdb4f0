"""Toxicity scoring based on a weighted finite-state grammar of insults and threats."""
