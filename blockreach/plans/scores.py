"""Queries that build, refresh and audit the scores in the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from blockreach.functions import geometry as geo
from blockreach.functions.cells import numeric_column_or_default, to_number
from blockreach.jobs.master_table import update_master_table
from blockreach.operators import master, scoring
from blockreach.operators.counts import count_within, totals_by_code
from blockreach.operators.master import PARKS, STOPS
from blockreach.operators.skew import skew_join
from blockreach.session import materialize, new_run_folder
from blockreach.sources.csv_table import read_master_csv, write_csv
from blockreach.sources.tables import Tables

_METRICS = master.metric_column_names([STOPS, PARKS])


def build_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial master CSV by counting and scoring the stops and parks within 800 m of each block."""
    tables = Tables(spark, data_dir)
    master_df = update_master_table(
        tables.blocks(), _scored_layers(tables), new_run_folder(spark, "master")
    )
    return master_df.withColumnRenamed("line_no", "fid")


def refresh_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the counts and scores of the existing master table, preserving manually added data."""
    tables = Tables(spark, data_dir)
    master_df = update_master_table(
        tables.blocks(), _scored_layers(tables), _write_master_csv(tables)
    )
    return master_df.select(
        col("line_no").alias("fid"), "mancodigo", "school_count", "note", *_METRICS
    )


def add_route_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a count and score for bus routes to the stored table, without recomputing the other layers."""
    tables = Tables(spark, data_dir)
    df = update_master_table(
        tables.blocks(), {"rutas": tables.routes()}, _write_master_csv(tables)
    )
    return df.select(
        col("line_no").alias("fid"),
        "mancodigo",
        *master.STORED_SCORES,
        "rutas_count",
        "rutas_score",
    )


def best_served_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten blocks by access to stops and parks, computed directly from the source layers."""
    tables = Tables(spark, data_dir)
    return master.rank_blocks(
        master.refresh_scores(tables.blocks(), _scored_layers(tables)),
        {STOPS: 1.0, PARKS: 1.0},
    )


def true_count_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores from true counts (0 for no match) and their difference from scores with counts floored at 1."""
    tables = Tables(spark, data_dir)
    blocks = tables.blocks().select("fid", "mancodigo", "geometry")
    layers = _scored_layers(tables)
    padded_cols = {f"{name}_padded": col(name) for name in layers}
    counts = count_within(blocks, "fid", layers).withColumns(padded_cols)
    totals = materialize(
        totals_by_code(
            counts, "mancodigo", [*layers, *padded_cols], at_least_one=list(padded_cols)
        )
    )
    scored = scoring.score_counts(
        totals, {c: f"{c}_score" for c in (*layers, *padded_cols)}, weight="block_rows"
    )
    columns = ["fid"]
    for name in layers:
        columns += [
            f"{name} AS {name}_count",
            f"{name}_score",
            f"{name}_score - {name}_padded_score AS {name}_shift",
        ]
    return skew_join(
        blocks.drop("geometry"), scored, ["mancodigo"], ["fid"]
    ).selectExpr(*columns)


def scores_within_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each block's true stop count within its district and across the whole region."""
    tables = Tables(spark, data_dir)
    counts = count_within(tables.blocks(), "fid", {"stop_count": tables.stops()})
    counts = materialize(counts.select("fid", "district_code", "stop_count"))
    scored = scoring.score_counts(counts, {"stop_count": "overall_score"})
    scored = scoring.score_counts(
        scored, {"stop_count": "district_score"}, by=["district_code"]
    )
    return scored.select(*counts.columns, "district_score", "overall_score")


def refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a refresh: classify each block code as added, removed, changed or same by its stop count and score."""
    tables = Tables(spark, data_dir)
    new_df = master.compute_scores_by_code(
        tables.blocks(), {"new": tables.stops()}
    ).filter(isnotnull("mancodigo"))
    old_df = master.get_stored_metrics(
        tables.read("master_table"), ["sitp_count", "sitp_score"]
    )
    old_df = old_df.selectExpr(
        "mancodigo",
        "sitp_count AS old_count",
        "sitp_score AS old_score",
        "true AS stored",
    )
    change = (
        when(isnull("stored"), "added")
        .when(isnull("new_count"), "removed")
        .when(expr("old_count = new_count AND old_score = new_score"), "same")
        .otherwise("changed")
    )
    joined = new_df.join(old_df, "mancodigo", "full")
    return joined.select(
        "mancodigo",
        change.alias("change_kind"),
        "old_count",
        "new_count",
        "old_score",
        "new_score",
    )


def rescore_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute percentiles and scores from stored stop, park and school counts, treating non-numeric values as 0."""
    df = Tables(spark, data_dir).read("master_table")
    count_cols = [
        numeric_column_or_default(df, f"{metric}_count").alias(metric)
        for metric in (STOPS, PARKS, "school")
    ]
    unpivoted = (
        df.select("line_no", *count_cols)
        .fillna(0.0)
        .unpivot("line_no", None, "metric", "amount")
    )
    return scoring.percentile_scores(
        materialize(unpivoted), "amount", "line_no", by=["metric"]
    )


def approx_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each block's perimeter from 1 to 5 using a quantile sketch instead of exact ranks."""
    perimeter = coalesce(geo.length(), lit(0.0)).alias("perimeter_m")
    perimeters_df = materialize(
        Tables(spark, data_dir).blocks().select("fid", perimeter)
    )
    return scoring.approximate_scores(perimeters_df, "perimeter_m")


def block_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed, duplicate or unmatched block codes, which would inflate counts or break a merge."""
    tables = Tables(spark, data_dir)
    master_df = tables.read("master_table")
    versions = (
        master_df.groupBy(*master_df.drop("line_no").columns)
        .count()
        .groupBy("mancodigo")
    )
    master_counts = versions.agg(
        F.sum("count").alias("master_rows"), count("*").alias("master_versions")
    )
    geometries = (
        tables.read("city_blocks")
        .groupBy("mancodigo", "rings")
        .count()
        .groupBy("mancodigo")
    )
    block_counts = geometries.agg(
        F.sum("count").alias("block_rows"), count("rings").alias("shapes")
    )
    count_cols = ["block_rows", "shapes", "master_rows", "master_versions"]
    by_code = (
        block_counts.unionByName(master_counts, allowMissingColumns=True)
        .fillna(0)
        .groupBy("mancodigo")
    )
    well_formed = coalesce(col("mancodigo").rlike(r"\A[0-9]{10}\z"), lit(False))
    report = by_code.agg(
        well_formed.alias("well_formed"),
        *[F.sum(name).alias(name) for name in count_cols],
    )
    return report.filter("NOT well_formed OR block_rows != 1 OR master_rows != 1")


def master_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the master table through CSV, preserving text, casting metrics and counting unparseable values."""
    df = read_master_csv(spark, _write_master_csv(Tables(spark, data_dir)))
    metrics = ["school_count", *_METRICS]
    invalid_count = sum(
        (isnotnull(name) & to_number(col(name)).isNull()).cast("int")
        for name in metrics
    )
    typed_df = master.cast_metrics_to_numeric(
        df.withColumn("bad_cells", invalid_count), metrics
    )
    return typed_df.select("line_no", "mancodigo", "note", *metrics, "bad_cells")


def _scored_layers(tables: Tables) -> dict[str, DataFrame]:
    return {STOPS: tables.stops(), PARKS: tables.parks()}


def _write_master_csv(tables: Tables) -> str:
    """Write the current master table to a new location in its editable CSV format, and return the path."""
    location = f"{new_run_folder(tables.spark, 'master')}/table"
    write_csv(tables.read("master_table"), location)
    return location
