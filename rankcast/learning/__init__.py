"""Fitting, validating and tuning boosted trees."""
