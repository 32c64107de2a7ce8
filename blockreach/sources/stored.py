"""Store layers and tables as Parquet, and JSON documents as text. Every write replaces the previous version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blockreach.functions.crs_text import get_srid
from blockreach.operators.layers import get_crs
from blockreach.session import spread
from blockreach.sources.editions import new_edition, require_version_path


def write_table(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table partitioned by ``partition_by`` and return a DataFrame that reads the written files."""
    with new_edition(df.sparkSession, location) as version_path:
        df.write.partitionBy(*partition_by).parquet(version_path)
    return df.sparkSession.read.schema(df.schema).parquet(version_path)


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the current version of a table, or unversioned Parquet files."""
    return spark.read.parquet(require_version_path(spark, location))


def write_layer(
    layer: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a layer's attributes, geometry and CRS, and return a DataFrame that reads the written files.

    Spark keeps the CRS in the schema. The ``srid`` column exposes its code to other tools.
    """
    return write_table(
        layer.withColumn("srid", lit(get_srid(get_crs(layer)))), location, partition_by
    )


def read_layer(spark: SparkSession, location: str) -> DataFrame:
    """Read a layer written by ``write_layer``."""
    layer = read_table(spark, location).drop("srid")
    return spread(layer, "geometry.bbox")


def write_documents(documents: DataFrame, location: str) -> None:
    """Write a single column of JSON documents, one per line."""
    with new_edition(documents.sparkSession, location) as version_path:
        documents.write.text(version_path)


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read stored JSON documents into the string column ``value``."""
    return spark.read.text(require_version_path(spark, location))
