"""noticeflow: public-procurement notice analytics on Spark.

The library ingests landed pages of a paged notice feed, normalizes the
records into a typed nested schema, merges them by control number into a
current-state table kept as immutable snapshots, and runs the reports that
sit on that table: deadline alerts, day-over-day comparison, segment
classification and feed audits. Every operator is a DataFrame transformation.
"""

__version__ = "0.1.0"
