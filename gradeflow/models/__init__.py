"""Statistical models of the grades.

Spark aggregates the rows into fixed-size summaries, such as sums of products or grid counts. Only
these are collected and fitted on the driver, so training takes a few passes at any data size.
"""
