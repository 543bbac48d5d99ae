"""Individual steps of the ROI and report pipelines, each runnable on its own against full tables.

They use the same operators as the jobs. Use them to trace an unexpected metric back to the step and
the rows that produced it.
"""
