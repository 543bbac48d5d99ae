"""Post history derived from the CMS change feed."""
