"""Engagement analytics: engaged time and sessions from third-party analytics events."""
