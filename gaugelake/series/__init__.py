"""Time series analysis of stored readings.

The data can be heavily skewed towards one item, so no task processes an item's entire series. Work is partitioned by
item and day, giving at most 86,400 current rows per group because timestamps have one-second resolution. Day boundaries
are handled by a short overlap between days, or by a second pass over one summary row per day.
"""
