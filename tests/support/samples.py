"""Small sample layers for hand-checkable tests. Coordinates are in metres from the projection's false origin."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blockreach.functions import geometry as geo
from blockreach.operators.layers import with_geometry
from tests.support.odd_rows import box
from tests.support.plane import Shape

ORIGIN = 1_000_000.0


def point(x, y):
    return "point", [[[x, y]]]


def line(*paths):
    return "line", list(paths)


def polygon(*rings):
    return "polygon", list(rings)


def make_random_shapes(seed, count):
    """Generate random points, lines and possibly self-intersecting polygons of widely varying sizes.

    Vertices lie on a coarse grid so that many shapes touch exactly.
    """
    rng, samples = random.Random(seed), []
    for _ in range(count):
        x, y, max_offset = (
            rng.randrange(-30, 30),
            rng.randrange(-30, 30),
            rng.choice([1, 2, 2, 5, 40]),
        )
        kind = rng.choice(["point", "line", "polygon", "polygon"])
        sizes = rng.choices(
            [1] if kind == "point" else [1, 2, 3, 4, 5, 12, 13, 30],
            k=rng.choice([1, 1, 3]),
        )
        parts = [
            [
                [
                    50 * (coord + rng.randint(-max_offset, max_offset))
                    for coord in (x, y)
                ]
                for _ in range(size)
            ]
            for size in sizes
        ]
        samples.append((kind, parts))
    return samples


def as_shape(sample):
    kind, parts = sample
    return Shape(kind, [np.add(part, ORIGIN) for part in parts])


def layer(spark, id_col, samples):
    """Build a geometry DataFrame from the samples, with sequential IDs starting at 1."""
    rows = [
        (n, kind, [np.add(part, ORIGIN).tolist() for part in parts])
        for n, (kind, parts) in enumerate(samples, 1)
    ]
    shapes_df = table(
        spark, f"{id_col} bigint, kind string, parts {geo.PARTS_TYPE}", rows
    )
    return with_geometry(shapes_df, geo.shape("kind", "parts", 3116), 3116).select(
        id_col, "geometry"
    )


def table(spark, ddl, rows):
    """Create a local DataFrame via Arrow so that Spark can read it without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_sample_blocks(spark, codes=("001", "002", "003", "004", "005")):
    """Create five 100 m by 100 m blocks at 3 km intervals along the x axis."""
    blocks_df = layer(
        spark, "fid", [polygon(box(3_000 * n, 0, 100, 100)) for n in range(5)]
    )
    return blocks_df.withColumn(
        "mancodigo", lit(list(codes))[col("fid").cast("int") - 1]
    )


def make_sample_stops(spark):
    """Create stops so that the five sample blocks have 3, 1, 0, 2 and 0 nearby.

    The third stop is exactly 800 m from the first block.
    """
    coords = [
        (50, 50),
        (50, 50),
        (900, 50),
        (3_500, 50),
        (6_901, 50),
        (6_700, 700),
        (9_050, -500),
        (9_400, 500),
    ]
    return layer(spark, "stop_id", [point(*xy) for xy in coords])


def make_sample_parks(spark):
    """Create parks so that the five sample blocks have 1, 0, 1, 0 and 2 nearby.

    The fourth block lies inside the last park's hole.
    """
    boxes = [
        (-1_500, -1_500, 3_000, 3_000),
        (6_500, -3_000, 20, 6_000),
        (12_200, 0, 100, 100),
        (12_900, 0, 100, 100),
    ]
    park_with_hole = polygon(
        box(7_800, -1_200, 2_500, 2_500), box(8_000, -1_000, 2_100, 2_100)
    )
    return layer(
        spark, "park_id", [*(polygon(box(*rect)) for rect in boxes), park_with_hole]
    )
