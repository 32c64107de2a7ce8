"""Test attribute schema inference for layers whose names and fields are not known in advance, using synthetic pages."""

import json

import pytest

from blockreach.cli import main
from blockreach.jobs import ingest
from blockreach.operators.layers import get_crs
from blockreach.plans import downloads
from blockreach.sources.stored import read_layer, read_table
from blockreach.sources.tables import SCHEMAS, Tables
from tests.support.odd_rows import make_timestamp
from tests.support.samples import table

HUGE_INTEGER = "1" + 40 * "0"
# Attribute name -> (raw JSON values for three features, inferred type, stored values for the first two features).
CASES = {
    "NAME": (['"upper"', "null", '"x"'], "string", ["upper", None]),
    "name": (["1", "-2", "null"], "bigint", [1, -2]),
    "name_2": (["true", "false", "null"], "boolean", [True, False]),
    "Geometry": (["1", "2.5", "3"], "double", [1.0, 2.5]),
    "fid": (["1", "2", "1e3"], "double", [1.0, 2.0]),
    "": (["null", "null", "null"], "string", [None, None]),
    "a.b `c`": (["3.0", "true", '"3"'], "string", ["3.0", "true"]),
    "AÑO": (
        ['[1, "a"]', f'{{"n": {HUGE_INTEGER}}}', "7"],
        "string",
        ['[1,"a"]', f'{{"n":{HUGE_INTEGER}}}'],
    ),
    "widest": ([str(2**63 - 1), str(-(2**63)), "0"], "bigint", [2**63 - 1, -(2**63)]),
    "too wide": ([str(2**63), HUGE_INTEGER, "0"], "double", [2.0**63, 1e40]),
    "long fraction": (
        ["12345678901234567890.0", "1", "1"],
        "double",
        [12345678901234567890.0, 1.0],
    ),
    "quoted": (
        [f'": {HUGE_INTEGER}"', HUGE_INTEGER, "1"],
        "string",
        [f": {HUGE_INTEGER}", HUGE_INTEGER],
    ),
}
UNSAFE_LAYER_NAME = "../Ríos y caños"


def feature(place, geometry):
    attributes = ", ".join(
        f"{json.dumps(name)}: {values[place]}" for name, (values, _, _) in CASES.items()
    )
    return f'{{"attributes": {{{attributes}}}, "geometry": {json.dumps(geometry)}}}'


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write the source tables. The third feature is rejected for missing geometry but still affects type inference."""
    tables = Tables(spark, str(tmp_path_factory.mktemp("pages")))
    edge_case_features = [
        feature(0, {"x": -74.1, "y": 4.6}),
        feature(1, {"paths": []}),
        feature(2, None),
    ]
    simple_features = [
        '{"attributes": {"name": "text here"}, "geometry": {"x": -74.1, "y": 4.6}}'
    ]
    download_rows = [
        (n, layer, "url", "1=1", 5, make_timestamp(12, 1), None)
        for n, layer in enumerate([UNSAFE_LAYER_NAME, "stops", "void"])
    ]
    bodies = (
        f'{{"features": [{", ".join(features)}]}}'
        for features in (edge_case_features, simple_features)
    )
    page_rows = [
        (n, n, 0, 200, make_timestamp(12, 1), body) for n, body in enumerate(bodies)
    ]
    for name, rows in (("layer_downloads", download_rows), ("layer_pages", page_rows)):
        table(spark, SCHEMAS[name], rows).write.parquet(tables.path(name))
    return tables


def test_infers_column_types_per_layer(spark, tables, tmp_path):
    layers = ingest.ingest_all_layers(tables, str(tmp_path))
    assert {
        name: (layer.count(), get_crs(layer)) for name, layer in layers.items()
    } == {
        UNSAFE_LAYER_NAME: (2, 3116),
        "stops": (1, 3116),
        "void": (0, 3116),
    }
    assert layers["stops"].select("name").dtypes == [("name", "string")]

    (folder,) = set((tmp_path / "layers").iterdir()) - {
        tmp_path / "layers" / name for name in ("stops", "void")
    }
    stored_df = read_layer(spark, str(folder))
    columns = {
        field.metadata["attribute"]: field
        for field in stored_df.schema
        if "attribute" in field.metadata
    }
    rows = sorted(stored_df.collect())
    actual = {
        name: (field.dataType.simpleString(), [row[field.name] for row in rows])
        for name, field in columns.items()
    }
    assert actual == {name: case[1:] for name, case in CASES.items()}
    renamed = {
        name: field.name for name, field in columns.items() if field.name != name
    }
    assert renamed == {
        "": "unnamed",
        "Geometry": "Geometry_2",
        "fid": "fid_2",
        "name": "name_3",
    }
    assert read_table(spark, f"{tmp_path}/rejects").collect() == [
        (UNSAFE_LAYER_NAME, 0, 2, "no_geometry")
    ]


def test_field_selection_prunes_columns_and_is_case_sensitive(spark, tables, tmp_path):
    main(["ingest-all", tables.folder, str(tmp_path), "--fields", "NAME", "widest"])
    assert read_layer(spark, f"{tmp_path}/layers/stops").columns == [
        "fid",
        "page_id",
        "feature_no",
        "geometry",
    ]
    with pytest.raises(ValueError, match="no feature has the attribute Widest"):
        ingest.ingest_all_layers(
            tables, str(tmp_path), ingest.ColumnSelection(["Widest"])
        )


def test_schema_report_infers_large_number_types_from_literal_syntax(spark, tables):
    report_df = downloads.infer_attribute_schema(spark, tables.folder).filter(
        "layer != 'stops'"
    )
    expected = {name: dtype for name, (_, dtype, _) in CASES.items()} | {
        "too wide": "bigint"
    }
    assert dict(report_df.select("attribute_name", "value_type").collect()) == expected
