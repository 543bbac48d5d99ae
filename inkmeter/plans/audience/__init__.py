"""Audience analytics: readers, sessions and retention."""
