"""Convert schemaless feature attributes to typed columns, with one table per layer.

Service attribute names are case-sensitive, whereas Spark, SQLite and most GIS tools are case-insensitive. Each column
uses its attribute's name where possible, gets a numeric suffix on collision, and always stores the original name in
its metadata.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, map_filter, struct

from blockreach.functions.cells import unique_column_name
from blockreach.functions.sqltext import quoted
from blockreach.sources import pages

# Above this limit across all layers, attribute names are data rather than schema. ``pages.read_features`` has no limit.
MAX_COLUMNS = 20_000

_CELL_TYPE = "struct<attribute_name: string, value_type: string, text_value: string, number_value: double>"


def infer_layer_schemas(
    features: DataFrame, fields: Collection[str] | None = None
) -> dict[str, dict[str, str]]:
    """Infer the column type of each attribute per layer, optionally restricted to ``fields``.

    Uses the narrowest of ``boolean``, ``bigint``, ``double`` and ``string`` that fits all of the attribute's values.
    Only names and types are collected to the driver. Raises ``ValueError`` for a field that no feature has.
    """
    if fields is not None:
        if not fields:
            return {}
        features = features.withColumn(
            "attributes", map_filter("attributes", lambda name, _: name.isin(*fields))
        )
    types_df = pages.attribute_types(features, any_length=False).select(
        "layer", "attribute_name", "value_type"
    )
    type_rows = types_df.coalesce(1).head(MAX_COLUMNS + 1)
    if len(type_rows) > MAX_COLUMNS:
        raise ValueError(
            f"the features have over {MAX_COLUMNS} attribute names; choose the fields to keep"
        )
    missing_fields = sorted(set(fields or []) - {name for _, name, _ in type_rows})
    if missing_fields and not features.isEmpty():
        raise ValueError(
            f"no feature has the attribute {', '.join(missing_fields)}; names are compared exactly"
        )
    schemas = defaultdict(dict)
    for layer, name, column_type in sorted(type_rows):
        schemas[layer][name] = column_type
    return dict(schemas)


def typed_columns(schema: Mapping[str, str], reserved: Sequence[str]) -> list[Column]:
    """Return a uniquely named, typed column for each attribute in ``schema``, avoiding the ``reserved`` names."""
    column_names: dict[str, str] = {}
    # Assign exact names first, so that a suffixed name never collides with another attribute's original name.
    for allow_rename in (False, True):
        for attribute in (
            attribute for attribute in schema if attribute not in column_names
        ):
            name = unique_column_name(
                attribute or "unnamed", [*reserved, *column_names.values()]
            )
            if allow_rename or name == attribute:
                column_names[attribute] = name
    columns = pages.attribute_cells(schema).items()
    return [
        column.alias(column_names[attribute], metadata={"attribute": attribute})
        for attribute, column in columns
    ]


def unpivot_attributes(layer: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Unpivot a layer's ``typed_columns`` to long format, so that layers with different schemas can be compared.

    Each row has ``id_cols``, ``attribute_name``, ``value_type``, and the value in ``number_value`` for doubles or
    ``text_value`` for all other types.
    """
    structs = []
    for field in (field for field in layer.schema if "attribute" in field.metadata):
        column = col(quoted(field.name))
        dtype = field.dataType.simpleString()
        values = (lit(None), column) if dtype == "double" else (column, lit(None))
        structs.append(
            struct(lit(field.metadata["attribute"]), lit(dtype), *values).cast(
                _CELL_TYPE
            )
        )
    return layer.select(*id_cols, inline(array(*structs).cast(f"array<{_CELL_TYPE}>")))
