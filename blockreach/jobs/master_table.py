"""Build and refresh the stored master table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blockreach.jobs import download, ingest
from blockreach.operators.counts import WALKING_DISTANCE_M
from blockreach.operators.layers import require_columns
from blockreach.operators.master import (
    CODE,
    LINE_NUMBER,
    cast_code_to_string,
    find_conflicting_codes,
    count_layers_by_code,
    refresh_scores,
    scores_from_counts,
)
from blockreach.session import materialize, run_concurrently
from blockreach.sources.csv_table import read_master_csv, read_numbered_csv, write_csv
from blockreach.sources.editions import current_version_path, new_edition
from blockreach.sources.service import Service
from blockreach.sources.stored import write_table


def conflicts_location(location: str) -> str:
    """Return the path where a refresh reports codes that had conflicting rows in the previous version."""
    return f"{location.rstrip('/')}_conflicts"


def downloads_location(location: str) -> str:
    """Return the path where service downloads are stored, one version per refresh."""
    return f"{location.rstrip('/')}_downloads"


def update_master_table(
    blocks: DataFrame,
    layers: Mapping[str, DataFrame],
    location: str,
    distance: float = WALKING_DISTANCE_M,
    at_least_one: bool = True,
) -> DataFrame:
    """Write counts and scores for the amenity layers to the CSV table at ``location`` and return the new version.

    Creates the table if it does not exist. Otherwise all other columns are preserved, so a layer can be added
    or recomputed independently. The previous version stays current until the new one is fully written.
    """
    spark = blocks.sparkSession
    if not current_version_path(spark, location):
        return write_csv(
            refresh_scores(blocks, layers, None, distance, at_least_one), location
        )
    counts, previous = run_concurrently(
        spark,
        lambda: count_layers_by_code(blocks, layers, distance, at_least_one),
        lambda: materialize(read_master_csv(spark, location)),
    )
    table, conflicts = run_concurrently(
        spark,
        lambda: scores_from_counts(blocks, counts, list(layers), previous),
        lambda: materialize(find_conflicting_codes(previous)),
    )
    write_table(conflicts, conflicts_location(location))
    return write_csv(table, location)


def refresh_from_service(
    blocks: DataFrame,
    downloads: DataFrame,
    layers: Sequence[str],
    service: Service,
    location: str,
    distance: float = WALKING_DISTANCE_M,
    at_least_one: bool = True,
    strict: bool = False,
    folder: str | None = None,
    attempts: int = download.MAX_ATTEMPTS,
) -> DataFrame:
    """Download the given amenity ``layers`` and pass them to ``update_master_table``.

    Failed downloads are skipped and reported, like those that are incomplete or have no count. If ``strict``, a failed
    download raises ``IncompleteDownload`` instead and leaves the table unchanged. Each refresh downloads from
    scratch into a new version under ``downloads_location``; pass the ``folder`` of an interrupted run to resume from
    the pages it already fetched.
    """
    blocks = cast_code_to_string(blocks)
    requested = downloads.filter(col("layer").isin(*layers))
    with (
        nullcontext(folder)
        if folder
        else new_edition(blocks.sparkSession, downloads_location(location))
    ) as folder:
        fetched = download.fetch_downloads(requested, service, folder, attempts)
        if strict and (
            failed_count := fetched.report.filter("outcome = 'failed'").count()
        ):
            raise ingest.IncompleteDownload(
                f"{failed_count} of the downloads in {folder} failed; the table was not changed"
            )
        targets = {name: f"{folder}/layers/{name}" for name in layers}
        amenities = download.write_downloads(
            fetched, folder, targets, ingest.ColumnSelection(fields=[])
        ).layers
    return update_master_table(blocks, amenities, location, distance, at_least_one)


def import_master_table(
    spark: SparkSession, source: str, location: str, split_bytes: int | None = None
) -> DataFrame:
    """Import a single external CSV file as the master table, preserving its record order for browsing.

    The file is read in parallel and all values remain unmodified strings. Returns the imported records in the format
    of ``read_numbered_csv``. Raises ``FileNotFoundError`` if the file is missing, and ``ValueError`` if it has no code
    column.
    """
    records = materialize(read_numbered_csv(spark, source, split_bytes))
    require_columns(cells := records.select("cells.*"), CODE)
    data_columns = [
        col("cells")[name].alias(name) for name in cells.drop(LINE_NUMBER).columns
    ]
    write_csv(
        records.select(col("record_no").alias(LINE_NUMBER), *data_columns), location
    )
    return records
