"""Commands that download and ingest layers from a feature service or its saved responses."""

from __future__ import annotations

import argparse
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from blockreach.cli.arguments import (
    AddCommand,
    Arguments,
    add_count_options,
    add_distance_option,
    pair,
)
from blockreach.jobs import download, end_to_end, ingest
from blockreach.jobs.master_table import refresh_from_service
from blockreach.operators import master
from blockreach.sources.locations import open_layer
from blockreach.sources.service import (
    FeatureService,
    LayerQuery,
    LiveService,
    ReplayService,
    Service,
)
from blockreach.sources.tables import Tables


def add_commands(add_command: AddCommand) -> None:
    """Register this module's subcommands."""
    download_parser = add_command(_download, "url", "tables", "layer")
    download_parser.add_argument(
        "--resume", type=int, metavar="ID", help="finish an earlier download"
    )
    add_command(_ingest, "tables", "layer", "target", "rejects").add_argument(
        "--fields", nargs="+", metavar="NAME[:TYPE]", help="keep only these attributes"
    )
    add_command(_ingest_all, "tables", "folder").add_argument(
        "--fields", nargs="+", help="keep only these attributes"
    )
    run_all_parser = add_command(_run_all, "tables", "folder")
    run_all_parser.add_argument("-n", type=int, default=master.DEFAULT_TOP_ROWS)
    add_distance_option(run_all_parser)

    fetch_parser = add_command(_fetch, "folder")
    fetch_parser.add_argument(
        "--target", type=pair, action="append", default=[], metavar="NAME=TARGET"
    )
    refresh_parser = add_command(_refresh_from_service, "blocks", "table")
    refresh_parser.add_argument(
        "--strict",
        action="store_true",
        help="leave the table as it is if a download fails",
    )
    refresh_parser.add_argument(
        "--resume",
        metavar="FOLDER",
        help="go on with the downloads of a stopped refresh",
    )
    add_count_options(refresh_parser)
    for parser in (fetch_parser, refresh_parser):
        parser.add_argument("layers", type=pair, nargs="+", metavar="NAME=URL")
        parser.add_argument("--attempts", type=int, default=download.MAX_ATTEMPTS)
        parser.add_argument(
            "--saved",
            metavar="TABLES",
            help="answer from these saved replies, without a network",
        )
    for parser in (download_parser, fetch_parser, refresh_parser):
        _add_query_options(parser)


def _download(spark: SparkSession, args: Arguments) -> None:
    """Download a layer from a paginated feature service into the page tables."""
    tables = Tables(spark, args.tables)
    service = FeatureService(
        args.url, *_get_query_options(args), connections=args.connections
    )
    download_id = args.resume or ingest.start_download(tables, service, args.layer)
    print(f"download {download_id}")
    ingest.finish_download(tables, service, download_id)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest a layer's downloaded pages, projected to metres and with a typed column for each attribute."""
    columns = (
        _parse_column_selection(args.layer, args.fields)
        if args.fields
        else ingest.CODE_AS_TEXT
    )
    ingest.ingest_layers(
        Tables(spark, args.tables), {args.layer: args.target}, args.rejects, columns
    )


def _ingest_all(spark: SparkSession, args: Arguments) -> None:
    """Ingest all downloaded layers, projected to metres and with typed attributes."""
    ingest.ingest_all_layers(
        Tables(spark, args.tables), args.folder, ingest.ColumnSelection(args.fields)
    )


def _run_all(spark: SparkSession, args: Arguments) -> None:
    """Run the pipeline from downloaded pages to the top-ranked blocks, skipping completed steps."""
    top_blocks_df = end_to_end.rank_from_downloads(
        Tables(spark, args.tables), args.folder, n=args.n, distance=args.distance
    )
    top_blocks_df.show(args.n)


def _fetch(spark: SparkSession, args: Arguments) -> None:
    """Download layers concurrently, with retries, and write them projected to metres. Rerun to resume."""
    downloads_df, service = _downloads(spark, args)
    targets = {name: f"{args.folder}/layers/{name}" for name, _ in args.layers} | dict(
        args.target
    )
    report_df = download.download_layers(
        downloads_df, service, args.folder, targets, attempts=args.attempts
    ).report
    report_df.groupBy("layer", "outcome").sum("features", "stored_features").show()


def _refresh_from_service(spark: SparkSession, args: Arguments) -> None:
    """Download amenity layers from their services and refresh the master table in a single run."""
    (downloads_df, service), layer_names = _downloads(spark, args), [
        name for name, _ in args.layers
    ]
    options = args.distance, args.at_least_one, args.strict, args.resume, args.attempts
    master_df = refresh_from_service(
        open_layer(spark, args.blocks),
        downloads_df,
        layer_names,
        service,
        args.table,
        *options,
    )
    master_df.orderBy(master.LINE_NUMBER).select(
        master.CODE, *master.metric_column_names(layer_names)
    ).show(10)


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--where", default=LayerQuery.where)
    parser.add_argument("--fields", default=LayerQuery.out_fields)
    parser.add_argument("--page-size", type=int, default=LayerQuery.page_size)
    parser.add_argument(
        "--order-by",
        default=LayerQuery.order_by,
        help="the field that keeps pages apart",
    )
    parser.add_argument("--connections", type=int, default=LiveService.connections)


def _get_query_options(args: Arguments) -> tuple[str, str, int, str]:
    return args.where, args.fields, args.page_size, args.order_by


def _downloads(spark: SparkSession, args: Arguments) -> tuple[DataFrame, Service]:
    service = (
        ReplayService(Tables(spark, args.saved))
        if args.saved
        else LiveService(connections=args.connections)
    )
    queries = {
        name: LayerQuery(url, *_get_query_options(args)) for name, url in args.layers
    }
    return service.downloads(spark, queries), service


def _parse_column_selection(
    layer: str, fields: Iterable[str]
) -> ingest.ColumnSelection:
    column_types = dict(field.partition(":")[::2] for field in fields)
    return ingest.ColumnSelection(
        list(column_types),
        {layer: {name: dtype for name, dtype in column_types.items() if dtype}},
    )
