"""Count and score the amenities within a given distance of city blocks, using Apache Spark.

* ``functions``: Column expressions for geometry, projection, numbers, JSON and URLs.
* ``operators``: DataFrame transformations, including distance joins, scoring and ranking.
* ``kernels``: NumPy routines that run on the executors.
* ``sources``: readers and writers.
* ``jobs`` and ``streaming``: end-to-end jobs that write their results to storage.
* ``plans``: named queries over a directory of input tables.
"""

__version__ = "0.1.0"
