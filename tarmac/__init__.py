"""tarmac: airline on-time performance analytics on Apache Spark.

The library turns raw airline on-time records (yearly archive rows, or raw
CSV lines landed by monthly drops) into a typed flights table and answers
three questions over it:

* which carriers are most and least likely to arrive on schedule,
* which airports have the longest and shortest average taxi time,
* what the most common reason for a cancellation is,

plus trend, data-quality and streaming variants of the same measures.
Every step is a plain ``DataFrame -> DataFrame`` function built from Spark's
own operators, so Catalyst prunes columns, pushes filters to the scan and
plans partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
