"""Read views from the listings database or the Spark catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from blockreach.functions.sqltext import quoted
from blockreach.operators.layers import require_columns


def read_view(
    spark: SparkSession,
    name: str,
    columns: Sequence[str] | None = None,
    limit: int | None = None,
    jdbc: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the selected columns of a view, returning up to ``limit`` rows in no particular order.

    ``jdbc`` holds options for Spark's JDBC source, such as ``url`` and ``partitionColumn``; Spark then pushes the
    projection and limit down to the database. Without it, the name is resolved in the session catalog. Raises
    ``ValueError`` for an unknown view or column.
    """
    if limit is not None and limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    if not (jdbc or spark.catalog.tableExists(name)):
        raise ValueError(f"there is no view or table called {name}")
    view = (
        spark.read.format("jdbc").options(**jdbc, dbtable=name).load()
        if jdbc
        else spark.table(name)
    )
    if columns:
        require_columns(view, *columns)
        view = view.select(*map(quoted, columns))
    return view if limit is None else view.limit(limit)
