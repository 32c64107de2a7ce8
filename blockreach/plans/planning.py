"""Transport planning queries: service coverage, coverage gaps and possible improvements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from blockreach.operators import (
    master,
    models,
    neighbourhoods,
    statistics,
    stop_edits,
    transit,
)
from blockreach.operators.counts import (
    WALKING_DISTANCE_M,
    attach_counts,
    count_within,
    find_unmatched_sites,
    sum_weights_by_shape,
)
from blockreach.operators.layers import filter_usable_geometries
from blockreach.operators.regions import build_access_regions
from blockreach.operators.skew import skew_join
from blockreach.operators.spatial_join import distance_join, sum_within
from blockreach.plans.proximity import park_kind, stops_and_parks
from blockreach.session import materialize
from blockreach.sources.tables import Tables

HEAT_CELLS_M = (500, 2_000, 8_000)
HOT_SPOT_M = 300.0
SIGNIFICANT_Z = 1.96
REGION_DWELLINGS = 4_000


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dwellings with a stop, a park or both within 800 m, by sector, by district and overall."""
    tables = Tables(spark, data_dir)
    with_counts = count_within(tables.blocks(), "fid", stops_and_parks(tables))
    dwellings = "bigint(coalesce(dwellings, 0))"
    metrics = {
        "block_rows": "1",
        "dwellings": dwellings,
        "with_stop": f"if(stop_count > 0, {dwellings}, 0)",
        "with_park": f"if(park_count > 0, {dwellings}, 0)",
        "with_both": f"if(stop_count > 0 AND park_count > 0, {dwellings}, 0)",
        "mean_stops": f"{dwellings} * stop_count",
        "mean_parks": f"{dwellings} * park_count",
    }
    sectors = with_counts.groupBy("district_code", "sector_code")
    sectors = materialize(
        sectors.agg(
            *[F.expr(f"sum({expr}) AS {name}") for name, expr in metrics.items()]
        )
    )
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in metrics]
    report = sectors.select(lit("sector").alias("grain"), "*")
    for grain, keys in (("district", ["district_code"]), ("all", [])):
        totals = sectors.groupBy(*keys).agg(lit(grain).alias("grain"), *sums)
        report = report.unionByName(totals, allowMissingColumns=True)
    return report.withColumns(
        {name: try_divide(name, "dwellings") for name in ("mean_stops", "mean_parks")}
    )


def access_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's dwelling-weighted Gini coefficients of stop and park counts within 800 m."""
    tables = Tables(spark, data_dir)
    layers = {"stops": tables.stops(), "parks": tables.parks()}
    with_counts = count_within(tables.blocks(), "fid", layers).withColumn(
        "dwellings", greatest("dwellings", lit(0))
    )
    unpivoted = with_counts.unpivot(
        ["district_code", "dwellings"], list(layers), "layer", "count"
    )
    report = statistics.gini(
        unpivoted, "count", "dwellings", ["district_code", "layer"]
    )
    return report.withColumnRenamed("mean", "mean_count")


def approx_district_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count served blocks and distinct reachable stops per district, and estimate nearest-stop distance quantiles."""
    tables = Tables(spark, data_dir)
    blocks = tables.blocks().select("fid", "district_code", "geometry")
    locations = transit.distinct_stop_locations(tables.stops())
    pairs = distance_join(
        blocks, locations.select("spot", "stops", "geometry"), WALKING_DISTANCE_M
    )
    # Grouping sets produce one row per served block and one per (district, stop location) in a single pass.
    grouped = pairs.groupingSets(
        [["district_code", "fid"], ["district_code", "spot"]],
        "district_code",
        "fid",
        "spot",
    )
    grouped = grouped.agg(
        F.min("distance_m").alias("nearest"), F.max("stops").alias("stops")
    )
    with_all_districts = grouped.unionByName(
        blocks.select("district_code").distinct(), allowMissingColumns=True
    )
    summary = with_all_districts.groupBy("district_code").agg(
        count("fid").alias("served_rows"),
        F.expr("sum(if(spot IS NULL, 0, stops)) AS distinct_stops"),
        percentile_approx(
            when(isnotnull("fid"), col("nearest")), [0.5, 0.9], 2_000
        ).alias("quantiles"),
    )
    return summary.selectExpr(
        "*", "quantiles[0] AS p50_m", "quantiles[1] AS p90_m"
    ).drop("quantiles")


def stop_catchment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dwellings within 800 m of each stop, and those that would lose all service if it closed."""
    tables = Tables(spark, data_dir)
    return transit.catchment_loads(
        tables.stops(), tables.blocks(), "fid", WALKING_DISTANCE_M
    )


def distance_weighted_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block's floating catchment accessibility, giving less weight to distant and high-demand stops."""
    tables = Tables(spark, data_dir)
    blocks = tables.blocks()
    access = transit.floating_catchment_access(
        blocks, "fid", tables.stops(), WALKING_DISTANCE_M
    )
    return attach_counts(blocks.select("fid"), access, "fid")


def stop_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stops by density into hubs, such as a terminal's bays. A core stop has at least 4 stops within 60 m."""
    return transit.find_hubs(Tables(spark, data_dir).stops(), radius=60.0, min_stops=4)


def rides_to_regional_park(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable stop's routes within 30 m and the minimum rides to a stop within 100 m of a regional park."""
    tables = Tables(spark, data_dir)
    regional_parks = tables.parks().filter(park_kind() == "regional")
    return transit.min_rides_to_goals(
        tables.stops(), tables.routes(), regional_parks, boarding=30.0, arrival=100.0
    )


def underserved_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group blocks with no stop within 800 m into connected zones, with row and dwelling counts per zone."""
    zones = neighbourhoods.connected_zones(
        _unserved_blocks(Tables(spark, data_dir)), "fid", "dwellings"
    )
    return zones.withColumnRenamed("zone_amount", "zone_dwellings")


def propose_new_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to five new stop sites per district, each covering the most unserved dwellings within 800 m."""
    return transit.choose_sites(
        _unserved_blocks(Tables(spark, data_dir)),
        "fid",
        "district_code",
        WALKING_DISTANCE_M,
        picks=5,
    )


def walking_distance_to_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each usable block's shortest block-to-block walking distance to a stop, or null if over 800 m."""
    tables = Tables(spark, data_dir)
    distances = neighbourhoods.walking_distances(
        tables.blocks(), "fid", tables.stops(), WALKING_DISTANCE_M
    )
    return distances.withColumn("walkable", isnotnull("walk_m"))


def stop_coverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each district's served blocks and dwellings at the end of every month with stop edits.

    The full layer is counted once. Later months are incremental: only locations that lost or gained a stop are
    joined to the blocks.
    """
    tables = Tables(spark, data_dir)
    blocks = tables.blocks()
    changes = materialize(
        stop_edits.monthly_transitions(
            tables.read("bus_stops"), tables.read("stop_edits")
        )
    )
    point_deltas = sum_weights_by_shape(
        stop_edits.to_point_deltas(changes, keep=("month",)),
        ["stop_count"],
        by=("month",),
    )
    block_deltas = sum_within(
        blocks.select("fid", "geometry"),
        point_deltas,
        WALKING_DISTANCE_M,
        ["fid", "month"],
        ["stop_count"],
    )
    counts = block_deltas.withColumn(
        "count", F.sum("stop_count").over(Window.partitionBy("fid").orderBy("month"))
    )
    served_delta = "(int(count > 0) - int(count > stop_count))"
    metrics = {
        "served_rows": served_delta,
        "served_dwellings": f"{served_delta} * bigint(dwellings)",
        "count_sum": "stop_count",
    }
    deltas = counts.join(blocks, "fid").selectExpr(
        "month", "district_code", *[f"{expr} AS {n}" for n, expr in metrics.items()]
    )

    districts = blocks.select("district_code").distinct()
    calendar = districts.withColumn("month", changes.agg(collect_set("month")).scalar())
    monthly = (
        calendar.withColumn("month", explode("month"))
        .unionByName(deltas, allowMissingColumns=True)
        .fillna(0)
    )
    running_window = Window.partitionBy("district_code").orderBy("month")
    history = monthly.groupBy("month", "district_code").agg(
        *[F.sum(F.sum(n)).over(running_window).alias(n) for n in metrics]
    )
    return history.filter("month != ''").withColumnRenamed("month", "month_label")


def score_heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the blocks' stored total scores on 500 m, 2 km and 8 km square grids for a zoomable heat map."""
    cells = statistics.grid_summary(
        _scored_blocks(Tables(spark, data_dir)), "total", HEAT_CELLS_M
    )
    renames = {
        "rows": "block_rows",
        "valued": "scored_rows",
        "mean": "mean_total",
        "max": "max_total",
    }
    return cells.withColumnsRenamed(renames)


def score_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag significant hot and cold spots in stored block scores, using the Getis-Ord statistic within 300 m."""
    z_score = col("z_score")
    label = (
        when(z_score >= SIGNIFICANT_Z, "hot")
        .when(z_score <= -SIGNIFICANT_Z, "cold")
        .otherwise("none")
    )
    blocks = _scored_blocks(Tables(spark, data_dir))
    return statistics.getis_ord(blocks, "fid", "total", HOT_SPOT_M).withColumn(
        "spot", label
    )


def delineate_access_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable block a town and a region (a connected area with similar scores and about 4,000 dwellings)."""
    blocks = _scored_blocks(Tables(spark, data_dir)).select(
        "fid", "dwellings", *master.STORED_SCORES, "geometry"
    )
    blocks = materialize(blocks)
    regions = build_access_regions(
        blocks, "fid", "dwellings", master.STORED_SCORES, REGION_DWELLINGS
    )
    members = materialize(regions.join(blocks.drop("geometry"), "fid"))
    summary = members.groupBy("region_id").agg(
        count("*").alias("region_rows"),
        F.sum(greatest("dwellings", lit(0))).alias("region_dwellings"),
        *[avg(name).alias(f"region_{name}") for name in master.STORED_SCORES],
    )
    return skew_join(members, summary, ["region_id"], ["fid"])


def block_access_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster blocks into five types by stop, park and dwelling counts, as an alternative to fixed score bands."""
    tables = Tables(spark, data_dir)
    feature_columns = ["stop_count", "park_count", "homes"]
    with_counts = count_within(
        filter_usable_geometries(tables.blocks()), "fid", stops_and_parks(tables)
    )
    profiles = materialize(
        with_counts.withColumn("homes", greatest("dwellings", lit(0))).select(
            "fid", *feature_columns
        )
    )
    clustered = models.cluster_profiles(profiles, "fid", feature_columns, k=5)
    return clustered.drop("homes").withColumnRenamed("cluster", "block_type")


def _unserved_blocks(tables: Tables) -> DataFrame:
    return find_unmatched_sites(
        tables.blocks().select("fid", "district_code", "dwellings", "geometry"),
        "fid",
        tables.stops(),
    )


def _scored_blocks(tables: Tables) -> DataFrame:
    scored = master.with_stored_scores(
        tables.blocks(), "fid", tables.read("master_table")
    )
    return scored.withColumn("total", F.expr(" + ".join(master.STORED_SCORES)))
