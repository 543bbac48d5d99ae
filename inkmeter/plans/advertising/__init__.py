"""Advertising analyses: clicks, ad load and effective revenue per impression."""
