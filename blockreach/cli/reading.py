"""Commands that query stored tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from blockreach.cli.arguments import AddCommand, Arguments, pair
from blockreach.functions.geometry import BOX_FIELDS
from blockreach.functions.urls import ImageStore
from blockreach.jobs import map_windows, serving
from blockreach.operators import master
from blockreach.plans import named_queries
from blockreach.sources.csv_table import read_master_csv
from blockreach.sources.stored import read_table, write_table
from blockreach.sources.views import read_view


def add_commands(add_command: AddCommand) -> None:
    """Register this module's subcommands."""
    browse_parser = add_command(_browse, "table")
    browse_parser.add_argument(
        "--min", type=pair, action="append", default=[], metavar="NAME=COUNT"
    )
    browse_parser.add_argument("--limit", type=int, default=master.DEFAULT_PAGE_ROWS)
    browse_parser.add_argument("--offset", type=int, default=0)
    top_parser = add_command(_top, "table")
    top_parser.add_argument(
        "--weight", type=pair, action="append", default=[], metavar="NAME=WEIGHT"
    )
    top_parser.add_argument("-n", type=int, default=master.DEFAULT_TOP_ROWS)
    windows_parser = add_command(_windows, "target")
    windows_parser.add_argument("layers", type=pair, nargs="+", metavar="NAME=PATH")
    window_source_group = windows_parser.add_mutually_exclusive_group(required=True)
    window_source_group.add_argument(
        "--window", type=float, nargs=4, action="append", metavar=BOX_FIELDS
    )
    window_source_group.add_argument(
        "--table", help="Parquet with window_no, xmin, ymin, xmax and ymax"
    )

    feed_parser = add_command(_feed, "listings", "base_url")
    feed_parser.add_argument("--limit", type=int, default=20)
    export_feed_parser = add_command(_export_feed, "view", "base_url", "target")
    export_feed_parser.add_argument("--limit", type=int)
    details_parser = add_command(_details, "listings", "images", "base_url", "target")
    details_parser.add_argument("--ids", nargs="+")
    for parser in (feed_parser, export_feed_parser):
        parser.add_argument("--columns", nargs="+")
    for parser in (feed_parser, export_feed_parser, details_parser):
        parser.add_argument("--bucket", default=ImageStore.bucket)
        parser.add_argument(
            "--jdbc", type=pair, action="append", default=[], metavar="OPTION=VALUE"
        )

    query_parser = add_command(_query)
    query_parser.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument("tables")
    query_parser.add_argument("--target", help="store the result here as Parquet")


def _browse(spark: SparkSession, args: Arguments) -> None:
    """Print one page of the master table as JSON."""
    min_counts = {layer: float(count) for layer, count in args.min}
    print(
        serving.browse(
            read_master_csv(spark, args.table), min_counts, args.limit, args.offset
        ).json()
    )


def _top(spark: SparkSession, args: Arguments) -> None:
    """Print the top-ranked blocks in the master table as JSON."""
    weights = {master.STOPS: 1.0, master.PARKS: 1.0} | {
        layer: float(weight) for layer, weight in args.weight
    }
    print(serving.top(read_master_csv(spark, args.table), weights, args.n).json())


def _windows(spark: SparkSession, args: Arguments) -> None:
    """Query stored layers by map window and write the results."""
    if args.table:
        windows_df = read_table(spark, args.table)
    else:
        rows = [(window_no, *bbox) for window_no, bbox in enumerate(args.window, 1)]
        windows_df = spark.createDataFrame(rows, ["window_no", *BOX_FIELDS])
    write_table(map_windows.query_windows(windows_df, dict(args.layers)), args.target)


def _feed(spark: SparkSession, args: Arguments) -> None:
    """Print the latest listings as JSON."""
    options = ImageStore(args.base_url, args.bucket), args.limit, args.columns
    if "/" in args.listings:
        print(serving.feed(read_table(spark, args.listings), *options).json())
    else:
        print(
            serving.feed_from_view(
                spark, args.listings, *options, dict(args.jdbc)
            ).json()
        )


def _export_feed(spark: SparkSession, args: Arguments) -> None:
    """Export any number of listings from a view as JSON Lines, with their cover image URLs."""
    image_store = ImageStore(args.base_url, args.bucket)
    serving.export_feed(
        spark,
        args.view,
        image_store,
        args.target,
        args.columns,
        args.limit,
        dict(args.jdbc),
    )


def _details(spark: SparkSession, args: Arguments) -> None:
    """Write one JSON document per listing, including its images, optionally filtered by listing ID."""
    tables = (
        (
            read_table(spark, source)
            if "/" in source
            else read_view(spark, source, jdbc=dict(args.jdbc))
        )
        for source in (args.listings, args.images)
    )
    serving.publish_details(
        *tables, ImageStore(args.base_url, args.bucket), args.target, args.ids
    )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a directory of input tables, and show or write the result."""
    result_df = named_queries()[args.name](spark, args.tables)
    if args.target:
        write_table(result_df, args.target)
    else:
        result_df.show()
