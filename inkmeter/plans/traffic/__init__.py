"""Traffic metrics: page views and sessions by day, week, hour and URL."""
