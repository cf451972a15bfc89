"""marthouse: warehouse and data-mart jobs on Spark SQL and Structured Streaming.

The library is a set of ``DataFrame -> DataFrame`` functions (operators,
scalar functions, marts) with reading and writing at the edges.  Jobs that
persist tables take their output folder as an argument; when none is given
they write below the session's shared checkpoint folder
(``spark.checkpoint.dir``).
"""

__all__ = ["session"]
