"""Input tables loaded as Python lists, with simple reference implementations of rules shared across tests."""

import json
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests.support.plane import ShapeCollection, point_of, build_shape

IMAGE_PREFIX = "https://media.example.test/storage/v1/object/public/listing-images/"


def number(cell):
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return (
        float(cell)
        if cell is not None and re.fullmatch(pattern, cell.strip(" "))
        else None
    )


def is_positive_finite(value):
    return value is not None and 0 < value < math.inf


def build_image_url(path):
    return IMAGE_PREFIX + path if path else None


def compute_percentile_ranks(values):
    ordered = sorted(values)
    return [
        Fraction(
            bisect_left(ordered, v) + 1 + bisect_right(ordered, v), 2 * len(values)
        )
        for v in values
    ]


def scores(values):
    return (
        [math.ceil(5 * p) for p in compute_percentile_ranks(values)]
        if len(set(values)) > 1
        else [1] * len(values)
    )


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def find_connected_components(adjacency):
    """Return the connected components of a graph given as a mapping from each node to its neighbours."""
    visited, components = set(), []
    for start in adjacency:
        if start not in visited:
            visited.add(start)
            components.append([start])
            for node in components[-1]:
                unvisited = [
                    other
                    for other in adjacency[node]
                    if other in adjacency and other not in visited
                ]
                visited.update(unvisited)
                components[-1] += unvisited
    return components


def parse_json_object(text):
    """Parse a JSON object, returning an empty dict if the text is invalid JSON or not an object."""

    def reject_constant(token):
        raise ValueError(token)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def get_nested_object(value, name):
    nested = value.get(name) if isinstance(value, dict) else None
    return nested if isinstance(nested, dict) else {}


def parse_page_features(page):
    """Return the page's feature list, or None if it has no such list or its HTTP status is not 200."""
    features = parse_json_object(page["page_body"]).get("features")
    return (
        features if page["http_status"] == 200 and isinstance(features, list) else None
    )


def decode_feature(feature):
    """Decode a raw feature into its geometry kind, parts, shape and attributes."""
    geometry = get_nested_object(feature, "geometry")
    kind = None
    parts = None
    if "x" in geometry and "y" in geometry:
        kind = "point"
        parts = [[[geometry["x"], geometry["y"]]]]
    elif "paths" in geometry:
        kind, parts = "line", geometry["paths"]
    elif "rings" in geometry:
        kind, parts = "polygon", geometry["rings"]
    shape = build_shape(kind, parts, 4326)
    return {
        "kind": kind,
        "parts": parts,
        "shape": shape,
        "attributes": get_nested_object(feature, "attributes"),
    }


class ReferenceDataset:
    """The Parquet input tables in a folder, loaded lazily and cached."""

    def __init__(self, folder):
        self.folder = folder

    @cache
    def __getitem__(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @property
    def blocks(self):
        return self["city_blocks"]

    @property
    def fids(self):
        return [block["fid"] for block in self.blocks]

    @cache
    def shapes(self, name):
        if name in ("bus_stops", "listings"):
            return ShapeCollection(map(point_of, self[name]))
        kind, column = (
            ("line", "paths") if name == "bus_routes" else ("polygon", "rings")
        )
        return ShapeCollection(
            build_shape(kind, row[column], 3116 if name == "city_blocks" else 4326)
            for row in self[name]
        )

    def shapes_by_id(self, name):
        return {
            next(iter(row.values())): shape
            for row, shape in zip(self[name], self.shapes(name))
        }

    @cache
    def near(self, feature_table, max_distance=800, site_table="city_blocks"):
        """For each site, return the distances to features within ``max_distance``, keyed by feature row index."""
        return [
            self.shapes(feature_table).near(site, max_distance)
            for site in self.shapes(site_table)
        ]

    def near_ids(self, feature_table, max_distance=800, site_table="city_blocks"):
        """Return the results of ``near`` keyed by feature ID, so that duplicate rows count once."""
        ids = [next(iter(row.values())) for row in self[feature_table]]
        return [
            {ids[n]: distance for n, distance in matches.items()}
            for matches in self.near(feature_table, max_distance, site_table)
        ]

    def counts(self, feature_table, max_distance=800, site_table="city_blocks"):
        return [
            len(matches)
            for matches in self.near(feature_table, max_distance, site_table)
        ]

    def code_counts(self, feature_table, least=1):
        return sum_by_code(
            [block["mancodigo"] for block in self.blocks],
            self.counts(feature_table),
            least,
        )

    @cached_property
    def first_rows(self):
        """Master rows deduplicated by non-null block code, keeping the lowest line number."""
        ordered = sorted(self["master_table"], key=lambda row: -row["line_no"])
        return {
            row["mancodigo"]: row for row in ordered if row["mancodigo"] is not None
        }

    def stored(self, block, *columns):
        return tuple(
            self.first_rows.get(block["mancodigo"], {}).get(name) or None
            for name in columns
        )

    def stored_scores(self, block):
        return tuple(map(number, self.stored(block, "sitp_score", "parques_score")))

    @cached_property
    def chosen_pages(self):
        download_ids = {download["download_id"] for download in self["layer_downloads"]}
        pages = sorted(self["layer_pages"], key=lambda page: page["page_id"])
        valid_pages = [
            page
            for page in pages
            if page["download_id"] in download_ids
            and parse_page_features(page) is not None
        ]
        return list(
            {
                (page["download_id"], page["result_offset"]): page
                for page in valid_pages
            }.values()
        )

    @cached_property
    def features(self):
        """One record per feature in ``chosen_pages``, with its page columns, attributes and decoded geometry."""
        layer_by_download = {
            download["download_id"]: download["layer"]
            for download in self["layer_downloads"]
        }
        records = []
        for page in self.chosen_pages:
            for index, feature in enumerate(parse_page_features(page)):
                records.append(
                    {
                        **page,
                        "layer": layer_by_download[page["download_id"]],
                        "feature_no": index,
                        **decode_feature(feature),
                    }
                )
        return records

    @cached_property
    def galleries(self):
        def sort_key(image):
            return (
                image["sort_order"] is None,
                image["sort_order"] or 0,
                image["image_id"],
            )

        return group_by_key(
            sorted(self["listing_images"], key=sort_key),
            lambda image: image["listing_id"],
        )

    def image_urls(self, listing_id):
        return [
            build_image_url(image["image_path"])
            for image in self.galleries.get(listing_id, [])
        ]

    @cached_property
    def valid_edits(self):
        edits = {edit["edit_id"]: edit for edit in self["stop_edits"]}.values()
        complete_edits = [
            edit
            for edit in edits
            if edit["stop_id"] is not None and edit["edited_at"] is not None
        ]
        valid = [
            edit for edit in complete_edits if edit["edit_kind"] in ("upsert", "delete")
        ]
        return sorted(valid, key=lambda edit: (edit["edited_at"], edit["edit_id"]))

    def stops_after(self, edits):
        """Apply upserts and deletes in order, returning each remaining stop's last edit or original row."""
        latest = {row["stop_id"]: row for row in [*self["bus_stops"], *edits]}
        return [row for row in latest.values() if row.get("edit_kind") != "delete"]

    def count_points(self, rows):
        points = ShapeCollection(map(point_of, rows))
        return [len(points.near(block, 800)) for block in self.shapes("city_blocks")]


def sum_by_code(codes, counts, least):
    totals = Counter()
    for code, count in zip(codes, counts):
        totals[code] += max(count, least)
    return [0 if code is None else totals[code] for code in codes]
