"""Article analytics: lifetime value and reader navigation between articles."""
