"""End-to-end pipeline from saved service pages to a ranking of the best-served blocks."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from blockreach.jobs import ingest
from blockreach.jobs.master_table import update_master_table
from blockreach.operators import master
from blockreach.operators.counts import WALKING_DISTANCE_M
from blockreach.session import run_concurrently
from blockreach.sources.csv_table import read_master_csv
from blockreach.sources.editions import current_version_path
from blockreach.sources.stored import read_layer, write_table
from blockreach.sources.tables import Tables

# Maps each amenity's name in the master table to its layer name in the downloads.
AMENITY_LAYERS = {master.STOPS: "stops", master.PARKS: "parks"}

_log = logging.getLogger(__name__)


def rank_from_downloads(
    tables: Tables,
    folder: str,
    weights: Mapping[str, float] | None = None,
    n: int = master.MAX_TOP_ROWS,
    distance: float = WALKING_DISTANCE_M,
) -> DataFrame:
    """Audit the downloads, ingest the layers, build the master table and return its top ``n`` rows.

    Each step writes its output under ``folder``. Completed steps are skipped, so calling this again resumes an
    interrupted run. Use a new folder for new downloads.
    """
    spark = tables.spark
    master_path = f"{folder}/master"
    layers = {
        name: f"{folder}/{name}"
        for name in (ingest.BLOCK_LAYER, *AMENITY_LAYERS.values())
    }
    _audit_and_ingest(
        tables, layers, f"{folder}/rejects", f"{folder}/incomplete_downloads"
    )
    if not current_version_path(spark, master_path):
        amenities = {
            name: read_layer(spark, layers[source])
            for name, source in AMENITY_LAYERS.items()
        }
        update_master_table(
            read_layer(spark, layers[ingest.BLOCK_LAYER]),
            amenities,
            master_path,
            distance,
        )
    return master.rank_blocks(
        read_master_csv(spark, master_path),
        weights or dict.fromkeys(AMENITY_LAYERS, 1.0),
        n,
    )


def _audit_and_ingest(
    tables: Tables, layers: Mapping[str, str], rejects: str, report_path: str
) -> None:
    """Run the audit and ingest steps unless already complete, parsing the pages only once."""
    spark = tables.spark
    downloads_df = tables.read("layer_downloads")

    def audit(parsed_pages: ingest.ParsedPages) -> None:
        num_incomplete = write_table(
            ingest.audit_parsed_pages(parsed_pages, downloads_df).filter(
                "verdict != 'complete'"
            ),
            report_path,
        ).count()
        if num_incomplete:
            _log.warning(
                "%d downloads came back incomplete; see %s", num_incomplete, report_path
            )

    write_layers = partial(ingest.store_delivery, targets=layers, rejects=rejects)
    step_outputs = {audit: [report_path], write_layers: [*layers.values(), rejects]}
    pending_steps = [
        step
        for step, paths in step_outputs.items()
        if not all(current_version_path(spark, path) for path in paths)
    ]
    if pending_steps:
        parsed_pages = ingest.parse_saved_pages(
            tables.read_spread("layer_pages"), downloads_df, layers
        )
        run_concurrently(
            spark, *[partial(step, parsed_pages) for step in pending_steps]
        )
