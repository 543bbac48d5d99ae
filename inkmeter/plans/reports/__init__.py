"""Metrics and page rendering for the weekly and daily reports."""
