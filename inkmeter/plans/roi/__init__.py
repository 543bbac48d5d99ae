"""Content ROI: revenue and audience metrics per article."""
