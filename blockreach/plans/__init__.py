"""Named queries: each takes a SparkSession and the input table directory, and returns a DataFrame.

They run the operators and jobs with default settings, such as the 800 m walking distance. A query that writes
data uses a new directory under ``spark.checkpoint.dir``; call the job directly to choose the location.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function in this package's modules that takes ``spark`` and ``data_dir``, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            ) == ["spark", "data_dir"]:
                queries[name] = function
    return queries


def load_reference_sql(name: str) -> str:
    """Load a query's reference implementation, plain DuckDB SQL over the input tables, from ``sql/<name>.sql``.

    The SQL is not designed to scale. It documents the expected result, and the tests check the query against it.
    A ``-- include <name>`` line is replaced with the contents of that SQL file.
    """
    sql = (
        resources.files(__name__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(
        r"^-- include (\S+)\n",
        lambda match: load_reference_sql(match[1]),
        sql,
        flags=re.MULTILINE,
    )
