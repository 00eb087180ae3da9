"""Column-level helpers: rounding, calendar, tiers and vectorised special functions."""
