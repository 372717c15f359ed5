"""Strategy reports over the silver tables.

Reports read the results table rather than the gold fact table, where a duplicate qualifying or standings row would
double-count a result. Results are not deduplicated, and null points are treated as 0.
"""
