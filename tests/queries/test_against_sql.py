"""Check queries that can be expressed in SQL against their reference SQL run in DuckDB."""

import duckdb
import pyarrow.parquet as pq
import pytest

from blockreach.plans import (
    downloads,
    exports,
    listings,
    load_reference_sql,
    proximity,
    rankings,
    scores,
    updates,
)
from blockreach.sources.tables import SCHEMAS
from tests.support.compare import assert_rows_equal, checks

QUERIES = [
    downloads.audit_downloads,
    downloads.resume_downloads,
    exports.answer_map_windows,
    exports.scan_geopackage_files,
    listings.export_feed_view,
    listings.listing_access_since_posted,
    listings.listing_image_audit,
    listings.price_percentile_scores,
    proximity.count_stops_near_blocks,
    proximity.park_counts_by_kind,
    rankings.answer_browse_requests,
    rankings.answer_top_requests,
    rankings.browse_blocks,
    rankings.pareto_blocks,
    rankings.top_blocks,
    rankings.top_blocks_missing_layer,
    rankings.top_blocks_per_district,
    scores.best_served_blocks,
    scores.block_code_audit,
    scores.build_master_table,
    scores.master_csv_round_trip,
    scores.refresh_master_table,
    scores.rescore_master_table,
    scores.true_count_scores,
    updates.merge_stop_edits,
    updates.stream_amenity_counts,
    updates.stream_listing_views,
]
# These return projected coordinates or ratios, whose last digits depend on the order of floating-point operations.
MEASURING_QUERIES = [
    downloads.download_live_layer,
    downloads.ingest_layers_with_attributes,
    exports.convert_layer_crs,
    exports.shift_layer_datum,
    listings.comparable_listings,
]


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.from_arrow(pq.read_table(f"{data_dir}/{name}.parquet")).create(
                name
            )
        yield connection


@pytest.mark.parametrize(
    "name", [pytest.param(query.__name__, marks=checks(query)) for query in QUERIES]
)
def test_query_matches_reference_sql(name, rows, database):
    expected = database.sql(load_reference_sql(name))
    assert all(list(row) == expected.columns for row in rows[:1])
    assert_rows_equal(rows, expected.fetchall(), tolerance=0)


@pytest.mark.parametrize(
    "name",
    [pytest.param(query.__name__, marks=checks(query)) for query in MEASURING_QUERIES],
)
def test_query_matches_reference_sql_within_tolerance(name, rows, database):
    expected = database.sql(load_reference_sql(name))
    assert list(rows[0]) == expected.columns
    assert_rows_equal(rows, expected.fetchall(), tolerance=1e-9)
