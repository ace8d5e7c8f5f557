"""Models fitted on event data: prediction, forecasting, clustering and adjusted comparisons.

Aggregation and fitting run in Spark. Only the coefficients, whose number does not grow with the
event count, are collected to the driver.
"""
