"""Models of clicks, revenue, traffic, readers and titles, fitted with MLlib or with plain aggregations.

Predictive models train on an earlier period and score a later one, returning the actual outcome alongside
the prediction. Both periods are defined relative to the run time.
"""
