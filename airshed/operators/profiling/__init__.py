"""Data profiling reports on each station's stored, uncleaned readings.

A value is valid here if it is finite and not the missing-value sentinel. Rows are not deduplicated.
Window functions in these modules run on aggregated data, so each station's partition size is bounded
by the number of calendar periods or columns.
"""
