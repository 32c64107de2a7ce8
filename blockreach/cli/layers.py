"""Commands that transform stored layers and build the master table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from blockreach.cli.arguments import (
    AddCommand,
    Arguments,
    add_count_options,
    add_distance_option,
    pair,
)
from blockreach.functions.datums import GRS80, Ellipsoid, Helmert
from blockreach.functions.projection import METRES, CoordinateSystem, TransverseMercator
from blockreach.jobs import catchments, exchange, map_windows
from blockreach.jobs.master_table import import_master_table, update_master_table
from blockreach.operators import master
from blockreach.sources.geopackage import read_geopackages, write_geopackages
from blockreach.sources.locations import open_layer, store_layer
from blockreach.sources.stored import write_table


def add_commands(add_command: AddCommand) -> None:
    """Register this module's subcommands."""
    add_distance_option(add_command(_buffer, "layer", "target"))
    count_parser = add_command(_count, "blocks", "amenities", "target")
    count_parser.add_argument("csv", nargs="?")
    count_buffers_parser = add_command(_count_buffers, "blocks", "amenities", "target")
    deliver_parser = add_command(_deliver, "blocks", "amenities", "folder")
    add_distance_option(deliver_parser)
    refresh_parser = add_command(_refresh, "blocks", "table")
    refresh_parser.add_argument("amenity", type=pair, nargs="+", metavar="NAME=LAYER")
    for parser in (count_parser, count_buffers_parser, deliver_parser):
        parser.add_argument("--column", default=f"{master.STOPS}_count")
    for parser in (count_parser, count_buffers_parser, refresh_parser):
        add_count_options(parser)
    add_command(_import_csv, "file", "table")

    export_parser = add_command(_export, "layer", "target", "name")
    export_parser.add_argument(
        "--key", default=master.BLOCK_ID, help="the unique integer id"
    )
    export_parser.add_argument(
        "--by", help="a column whose values get files of their own"
    )
    scan_parser = add_command(_scan, "folder", "name", "target")
    scan_parser.add_argument("--where", help="a SQL condition")
    scan_parser.add_argument(
        "--fields", nargs="+", help="the columns to keep, of which geometry may be one"
    )
    add_command(_cluster, "folder").add_argument(
        "layers", type=pair, nargs="+", metavar="NAME=LAYER"
    )

    convert_parser = add_command(_convert, "layer", "target")
    convert_parser.add_argument(
        "--crs",
        type=int,
        help="the target's EPSG code; a described system is then the source's",
    )
    convert_parser.add_argument(
        "--ellipsoid", type=float, nargs=2, metavar=("AXIS", "1/F")
    )
    convert_parser.add_argument(
        "--translation",
        type=float,
        nargs=3,
        metavar="METRES",
        help="from GRS80 to the datum",
    )
    convert_parser.add_argument(
        "--rotation",
        type=float,
        nargs=3,
        metavar="MICRORADIANS",
        default=[0.0, 0.0, 0.0],
    )
    convert_parser.add_argument("--scale", type=float, default=1.0)
    convert_parser.add_argument(
        "--grid",
        type=float,
        nargs=5,
        metavar=("LAT", "LON", "SCALE", "EASTING", "NORTHING"),
    )


def _buffer(spark: SparkSession, args: Arguments) -> None:
    """Write a buffer polygon for each geometry in a layer."""
    catchments.write_buffers(open_layer(spark, args.layer), args.target, args.distance)


def _count(spark: SparkSession, args: Arguments) -> None:
    """Write the blocks with their amenity counts as a layer, and optionally as CSV."""
    layers = open_layer(spark, args.blocks), open_layer(spark, args.amenities)
    catchments.write_blocks_with_counts(
        *layers, args.target, args.csv, args.distance, args.column, args.at_least_one
    )


def _count_buffers(spark: SparkSession, args: Arguments) -> None:
    """Write the block buffers with their amenity counts."""
    layers = open_layer(spark, args.blocks), open_layer(spark, args.amenities)
    catchments.write_buffers_with_counts(
        *layers, args.target, args.distance, args.column, args.at_least_one
    )


def _deliver(spark: SparkSession, args: Arguments) -> None:
    """Export the blocks with amenity counts, and their buffers, as two GeoPackage layers."""
    layers = open_layer(spark, args.blocks), open_layer(spark, args.amenities)
    for name in catchments.export_geopackages(
        *layers, args.folder, args.distance, args.column
    ):
        print(f"{args.folder}#{name}")


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Build or refresh the master table, and show its first rows."""
    blocks_df = open_layer(spark, args.blocks)
    layers = {name: open_layer(spark, source) for name, source in args.amenity}
    master_df = update_master_table(
        blocks_df, layers, args.table, args.distance, args.at_least_one
    )
    master_df.orderBy(master.LINE_NUMBER).select(
        master.CODE, *master.metric_column_names(layers)
    ).show(10)


def _import_csv(spark: SparkSession, args: Arguments) -> None:
    """Import a master table from a single CSV file of any size, preserving row order."""
    print(f"{import_master_table(spark, args.file, args.table).count()} records")


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write a layer as GeoPackage files."""
    write_geopackages(
        open_layer(spark, args.layer), args.target, args.name, args.key, args.by
    )


def _scan(spark: SparkSession, args: Arguments) -> None:
    """Write selected rows and columns of a GeoPackage layer. The filter is pushed down to the source files."""
    df = read_geopackages(spark, args.folder, args.name, args.where, args.fields)
    (store_layer if "geometry" in df.columns else write_table)(df, args.target)


def _cluster(spark: SparkSession, args: Arguments) -> None:
    """Write spatially clustered layers so that map window queries scan less data."""
    map_windows.write_clustered_layers(
        {name: open_layer(spark, source) for name, source in args.layers}, args.folder
    )


def _convert(spark: SparkSession, args: Arguments) -> None:
    """Reproject a layer to a CRS given by EPSG code or custom parameters (default: EPSG:3116)."""
    shift = args.translation and Helmert(
        args.translation, [angle / 1e6 for angle in args.rotation], args.scale
    )
    grid = args.grid and TransverseMercator(*args.grid)
    custom_crs = None
    if args.ellipsoid or shift or grid:
        custom_crs = CoordinateSystem(
            Ellipsoid(*args.ellipsoid) if args.ellipsoid else GRS80, shift, grid
        )
    target_crs, source_crs = (
        (args.crs, custom_crs) if args.crs else (custom_crs or METRES, None)
    )
    exchange.convert_layer(spark, args.layer, args.target, target_crs, source_crs)
