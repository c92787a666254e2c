"""Whole weighting runs and named report queries."""
