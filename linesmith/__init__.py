"""linesmith: batch analytics over raw record files, written as Spark DataFrame jobs.

Raw inputs (fixed-width weather records, station lists, climate site files,
traffic and listening logs, word documents, integer files and uploaded
archives) arrive as one row per text line.  The library types them with
built-in column expressions, classifies every line, and computes the
aggregates, joins, orderings, keyed tables and file layouts that the batch
jobs need.  Every job is a lazy DataFrame plan that Catalyst optimises and
that scales with the number of executors.
"""

__version__ = "0.1.0"
