"""Readers for parsed input tables and raw responses in the landing zone."""
