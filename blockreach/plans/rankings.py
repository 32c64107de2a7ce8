"""Queries that filter, paginate and rank the stored master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, isnotnull, isnull

from blockreach.jobs import serving
from blockreach.operators import master, paging, requests
from blockreach.operators.master import PARKS, STOPS
from blockreach.operators.ordering import top_n_per_group
from blockreach.operators.skyline import skyline
from blockreach.session import materialize, new_run_folder
from blockreach.sources.stored import write_table
from blockreach.sources.tables import Tables


def browse_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows 21 to 220 of blocks with 10+ stops and 5+ parks, plus the total count, and write them as JSON."""
    page = serving.browse(
        _read_master_table(spark, data_dir), {STOPS: 10, PARKS: 5}, limit=200, offset=20
    )
    df = page.deliver(new_run_folder(spark, "browse"))
    return df.select(
        "line_no", "place", "total", *df.drop("line_no", "place", "total").columns
    )


def top_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows by the sum of their stored stop and park scores, and write them as JSON."""
    return serving.top(
        _read_master_table(spark, data_dir), {STOPS: 1.0, PARKS: 1.0}, n=10
    ).deliver(new_run_folder(spark, "top"))


def top_blocks_missing_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a ranking request that references parks against a master table that has no park metric columns yet."""
    table = _read_master_table(spark, data_dir).drop(
        *master.metric_column_names([PARKS])
    )
    return master.rank_blocks(
        master.filter_minimums(table, {STOPS: 0, PARKS: 5}),
        {STOPS: -1.5, PARKS: 2.0},
        n=100,
    )


def top_blocks_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten block codes per district, with stops weighted 2 and parks 0.5."""
    tables = Tables(spark, data_dir)
    codes = tables.read("city_blocks").select("district_code", "mancodigo").distinct()
    total_score = master.weighted_total(zip(map(col, master.STORED_SCORES), (2.0, 0.5)))
    scores = master.get_stored_metrics(tables.read("master_table")).withColumn(
        "total_score", total_score
    )
    scored = codes.join(scores.filter(isnotnull("total_score")), "mancodigo")
    ranked = top_n_per_group(
        scored, ["district_code"], [desc("total_score"), asc("mancodigo")], 10
    )
    return ranked.select(
        "district_code", "place", "mancodigo", *master.STORED_SCORES, "total_score"
    )


def pareto_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto frontier (skyline) over stop, park and school counts, which requires no weights."""
    count_columns = ["sitp_count", "parques_count", "school_count"]
    df = master.cast_metrics_to_numeric(
        _read_master_table(spark, data_dir), count_columns
    ).select("line_no", "mancodigo", *count_columns)
    return skyline(
        materialize(df).dropna(subset=count_columns), "line_no", *count_columns
    )


def publish_master_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole table as precomputed JSON pages of 200 rows, so that browsing needs no query."""
    return serving.publish_pages(
        _read_master_table(spark, data_dir), new_run_folder(spark, "pages")
    )


def answer_browse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total match count and page bounds for each logged browse request."""
    tables = Tables(spark, data_dir)
    return paging.answer_pages(tables.read("api_requests"), tables.read("master_table"))


def answer_top_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank blocks for each valid logged request using its weights, and write rejected requests with the reason."""
    tables = Tables(spark, data_dir)
    validated = materialize(
        requests.validate_ranking_requests(tables.read("api_requests"))
    )
    write_table(
        validated.filter(isnotnull("reason")), new_run_folder(spark, "refused-requests")
    )
    return requests.answer_ranking_requests(
        validated.filter(isnull("reason")), tables.read("master_table")
    )


def _read_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("master_table")
