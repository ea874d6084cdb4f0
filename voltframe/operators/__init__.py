"""Generic operators for keyed time series, with no electricity-specific logic."""
