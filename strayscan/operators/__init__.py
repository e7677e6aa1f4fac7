"""Operators that transform DataFrames or fit models. Unused columns pass through unchanged."""
