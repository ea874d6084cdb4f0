"""Fitting, storing, scoring and evaluating price models."""
