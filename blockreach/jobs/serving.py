"""Serve front-end query results as rows and as JSON documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
)

from blockreach.functions.documents import WRITE_OPTIONS, to_document
from blockreach.functions.sqltext import quoted
from blockreach.functions.urls import ImageStore
from blockreach.operators import master
from blockreach.operators.layers import require_columns
from blockreach.operators.listings import (
    FEED_COLUMNS,
    get_latest_listings,
    with_cover_url,
    with_galleries,
)
from blockreach.operators.ordering import with_row_positions
from blockreach.session import materialize
from blockreach.sources.stored import read_documents, write_documents
from blockreach.sources.views import read_view


@dataclass(frozen=True)
class ServingResult:
    """A bounded query result, available as ``rows`` and as a JSON ``document`` in a one-row, one-column DataFrame."""

    rows: DataFrame
    document: DataFrame

    def json(self) -> str:
        """Return the document as a JSON string."""
        return self.document.first()[0]

    def deliver(self, location: str) -> DataFrame:
        """Write the document to ``location`` and return the rows."""
        write_documents(self.document, location)
        return self.rows


def browse(
    table: DataFrame,
    minimums: Mapping[str, float | None],
    limit: int = master.DEFAULT_PAGE_ROWS,
    offset: int = 0,
) -> ServingResult:
    """Return a page of master rows that meet the per-layer minimum counts, as ``{total, limit, offset, data}``.

    The counts and scores of scored layers are cast to numeric types; all other columns are unchanged.
    """
    scored_layers = [
        name[: -len("_score")]
        for name in table.columns
        if name.lower().endswith("_score")
    ]
    filtered = master.cast_metrics_to_numeric(
        master.filter_minimums(table, minimums),
        master.metric_column_names([*scored_layers, *minimums]),
    )
    page = materialize(master.paginate(filtered, limit, offset))
    total = filtered.agg(count("*")).scalar() if page.isEmpty() else F.max("total")
    pagination = (
        total.alias("total"),
        lit(limit).alias("limit"),
        lit(offset).alias("offset"),
    )
    return ServingResult(
        page,
        page.agg(
            to_document(
                *pagination,
                _collect_ordered("place", _data_columns(table)).alias("data"),
            )
        ),
    )


def top(
    table: DataFrame, weights: Mapping[str, float], n: int = master.DEFAULT_TOP_ROWS
) -> ServingResult:
    """Return the top ``n`` master rows by weighted sum of layer scores, as ``{n, weights, data}``."""
    top_rows = materialize(master.rank_blocks(table, weights, n))
    weights_struct = struct(
        *[lit(float(weight)).alias(layer) for layer, weight in weights.items()]
    )
    data = _collect_ordered("place", top_rows.columns[1:]).alias("data")
    return ServingResult(
        top_rows,
        top_rows.agg(
            to_document(lit(n).alias("n"), weights_struct.alias("weights"), data)
        ),
    )


def feed(
    listings: DataFrame,
    store: ImageStore,
    limit: int = 20,
    columns: Sequence[str] | None = None,
) -> ServingResult:
    """Return the latest listings with cover URLs as a single ``{items}`` document, limited to the maximum page size."""
    if limit > master.MAX_PAGE_ROWS:
        raise ValueError(
            f"limit must be at most {master.MAX_PAGE_ROWS}, got {limit}; export the feed for more"
        )
    latest = materialize(get_latest_listings(listings, store, limit, columns))
    return ServingResult(
        latest,
        latest.agg(
            to_document(_collect_ordered("place", latest.columns[1:]).alias("items"))
        ),
    )


def feed_from_view(
    spark: SparkSession,
    view: str,
    store: ImageStore,
    limit: int = 20,
    columns: Sequence[str] | None = None,
    jdbc: Mapping[str, str] | None = None,
) -> ServingResult:
    """Build the ``feed`` from a catalog or JDBC view, reading only the required columns."""
    required_columns = columns and list(dict.fromkeys([*columns, *FEED_COLUMNS]))
    return feed(
        read_view(spark, view, required_columns, jdbc=jdbc), store, limit, columns
    )


def export_feed(
    spark: SparkSession,
    view: str,
    store: ImageStore,
    target: str,
    columns: Sequence[str] | None = None,
    limit: int | None = None,
    jdbc: Mapping[str, str] | None = None,
) -> DataFrame:
    """Export a view as JSON Lines with a ``cover_url`` per item, and return the rows read back from ``target``.

    By default all rows and columns are exported, unordered and without a shuffle. The only required column is
    ``cover_path``, which is not exported if ``columns`` omits it. Null fields are included in the output.
    """
    helper_columns = (
        ["cover_path"]
        if columns and "cover_path" not in map(str.lower, columns)
        else []
    )
    rows = read_view(spark, view, columns and [*columns, *helper_columns], limit, jdbc)
    require_columns(rows, "cover_path")
    items = with_cover_url(rows, store).drop(*helper_columns)
    write_documents(items.select(to_document("*")), target)
    return read_documents(spark, target).select(
        inline(array(from_json("value", items.schema, WRITE_OPTIONS)))
    )


def publish_details(
    listings: DataFrame,
    images: DataFrame,
    store: ImageStore,
    target: str,
    ids: Sequence[str] | None = None,
) -> DataFrame:
    """Write a ``{listing, images}`` document for every listing, or for the given ids, and return the rows."""
    if ids is not None:
        id_filter = col("listing_id").isin([listing_id.lower() for listing_id in ids])
        listings = listings.filter(id_filter)
        images = images.filter(id_filter)
    details = materialize(with_galleries(listings, images, store))
    listing = struct(*map(quoted, listings.columns), "cover_url").alias("listing")
    write_documents(details.select(to_document(listing, "images")), target)
    return details


def publish_pages(
    table: DataFrame, target: str, page_size: int = master.DEFAULT_PAGE_ROWS
) -> DataFrame:
    """Write the full master table as ``{total, limit, offset, data}`` pages and return one row per page."""
    if not 1 <= page_size <= master.MAX_PAGE_ROWS:
        raise ValueError(
            f"a page must have from 1 to {master.MAX_PAGE_ROWS} rows, got {page_size}"
        )
    metric_columns = [
        name for name in table.columns if name.lower().endswith(("_count", "_score"))
    ]
    rows = master.cast_metrics_to_numeric(
        with_row_positions(table, [master.LINE_NUMBER]), metric_columns
    )
    pages = rows.groupBy(
        (col("position") - col("position") % page_size).alias("page_offset")
    ).agg(
        count("*").cast("int").alias("row_count"),
        F.max("total").alias("total"),
        F.min(master.LINE_NUMBER).alias("first_line_no"),
        F.max(master.LINE_NUMBER).alias("last_line_no"),
        _collect_ordered("position", _data_columns(table)).alias("data"),
    )
    document = to_document(
        "total",
        lit(page_size).alias("limit"),
        col("page_offset").alias("offset"),
        "data",
    )
    pages = materialize(pages.withColumn("page_json", document).drop("data"))
    write_documents(pages.select("page_json"), target)
    return pages


def _data_columns(table: DataFrame) -> list[str]:
    return [name for name in table.columns if name.lower() != master.LINE_NUMBER]


def _collect_ordered(order_by: str, columns: Sequence[str]) -> Column:
    """Aggregate the rows of a bounded group into an array of structs sorted by ``order_by``."""
    keyed_row = struct(
        col(order_by).alias("place"), struct(*map(quoted, columns)).alias("cells")
    )
    return sort_array(collect_list(keyed_row))["cells"]
