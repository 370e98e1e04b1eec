"""Batch and streaming jobs over movie ratings, built on Spark DataFrames.

Sub-packages:

* ``functions``: column expressions for the export and hand-off text formats;
* ``sources``: reading lines, the ingest jobs and the text sinks;
* ``operators``: favourites, catalogue joins, like counts, counters and sketches;
* ``plans``: the jobs that chain them, over folders or tables;
* ``streaming``: the same results kept current from streams.
"""
