"""Compare contamination detection with a brute-force edit-distance search, using a synthetic benchmark."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blockreach.llm import decontamination
from blockreach.llm.kernels import cgk
from blockreach.llm.kernels.sieve import NgramPrefilter
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_original_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(item, text):
    text, positions = np.array(text, object), np.arange(len(text) + 1)
    dp_row = np.zeros(len(positions), int)
    for word in item:
        dp_row = np.append(
            dp_row[0] + 1, np.minimum(dp_row[:-1] + (text != word), dp_row[1:] + 1)
        )
        dp_row = np.minimum.accumulate(dp_row - positions) + positions
    return int(dp_row.min())


@pytest.fixture(scope="module")
def case():
    rng = random.Random(9)
    items = [
        (n, generate_text(rng, size))
        for n, size in enumerate([8, 11, 17, 23, 31, 47, 60, 150])
    ]
    rows = [(n, generate_text(rng, 100), "aa", "web") for n in range(10)]
    for _, item in items:
        for edit_rate in (0, 0.1, 0.6):
            edited_item = apply_random_edits(
                rng, item, int(edit_rate * len(item.split()))
            )
            prefix = generate_text(rng, rng.choice([0, 40]))
            suffix = generate_text(rng, rng.choice([0, 9]))
            rows.append((len(rows), f"{prefix} {edited_item} {suffix}", None, None))
    rows += [
        (None, f"{items[2][1]} {items[3][1]} {items[2][1]}", None, None),
        rows[10],
        *make_edge_case_rows(),
    ]
    rows.append((700, f"{generate_text(rng, 5_000)} {items[1][1]}", "aa", "web"))
    matches = []
    for row, (item_id, item) in itertools.product(rows, items):
        if (
            edits := reference_edit_distance(item.split(), (row[1] or "").split())
        ) <= len(item.split()) // 5:
            matches.append((row, item_id, edits))
    return (
        rows,
        [
            *items,
            (50, None),
            (51, ""),
            (52, rows[0][1][:12]),
            (53, items[0][1]),
            items[1],
        ],
        matches,
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_best_match_has_minimum_substring_edit_distance(item, text):
    assert cgk.find_best_match(item, text)[0] == reference_edit_distance(item, text)


def test_meets_target_recall_at_max_edit_distance():
    rng = random.Random(10)
    items = [generate_text(rng, rng.randint(10, 110)) for _ in range(600)]
    texts = [
        f"{generate_text(rng, 20)} {apply_random_edits(rng, item, len(item.split()) // 5)} {generate_text(rng, 20)}"
        for item in items
    ]
    actual = cgk.find_items(
        pa.array(texts), cgk.build_index(pa.array(items), 0.2, 0.99, 8)
    ).to_pylist()
    assert (
        np.mean([[hit["item"] for hit in hits] == [n] for n, hits in enumerate(actual)])
        >= 0.99
    )


@pytest.mark.parametrize(
    "edit", [(1, 0), (1, 1), (0, 1)], ids=["left out", "replaced", "added"]
)
@pytest.mark.parametrize("placing", ["spread", "first", "middle", "last"])
def test_detects_every_edit_pattern_at_start_middle_and_end_of_text(edit, placing):
    rng, texts = random.Random(12), []
    items = [generate_text(rng, rng.randint(8, 140)) for _ in range(450)]
    for n, item in enumerate(items):
        words = item.split()
        indices = np.arange(len(words) // 5)
        n_unedited = len(words) - len(words) // 5
        positions = {
            "spread": 5 * indices + n % 5,
            "first": indices,
            "middle": indices + n_unedited // 2,
            "last": indices + n_unedited,
        }
        for pos in positions[placing][::-1]:
            words[pos : pos + edit[0]] = [f"x{rng.randrange(10**9)}"] * edit[1]
        texts.append(
            " ".join(
                [
                    generate_text(rng, 20 * (n % 3 != 0)),
                    *words,
                    generate_text(rng, 20 * (n % 3 != 1)),
                ]
            )
        )
    actual = cgk.find_items(
        pa.array(texts), cgk.build_index(pa.array(items), 0.2, 0.99, 8)
    ).to_pylist()
    assert (
        np.mean([[hit["item"] for hit in hits] == [n] for n, hits in enumerate(actual)])
        >= 0.99
    )


def test_short_items_match_only_verbatim_and_can_be_ignored(spark):
    items = spark.createDataFrame(
        [(1, "What is the capital of Burkina Faso?"), (2, "Ouagadougou"), (3, "?")],
        ITEMS_SCHEMA,
    )
    texts = [
        "Q: what is the capital of Burkina Faso",
        "What is the capital of Burkina?",
        "It is Ouagadougou.",
    ]
    for overrides, expected in (({}, [(0, 1), (2, 2)]), ({"min_words": 2}, [(0, 1)])):
        config = decontamination.SearchConfig(**overrides)
        actual = decontamination.find_contamination(
            documents(spark, list(enumerate(texts))), items, config
        )
        assert sorted(actual.select("doc_id", "item_id").collect()) == expected


def test_prefilter_for_large_benchmark_flags_contamination_with_few_false_positives():
    rng = random.Random(13)
    items = pa.array([generate_text(rng, rng.randint(8, 90)) for _ in range(5_000)])
    prefilter = NgramPrefilter(items.nbytes)
    for block in (items[:2_000], items[2_000:]):
        cgk.add_to_prefilter(prefilter, block, 0.2)
    contaminated = [
        apply_random_edits(rng, item, len(item.split()) // 5)
        for item in items.to_pylist()[::25]
    ]
    flags = cgk.may_hold_items(
        pa.array([*contaminated, *(generate_text(rng, 300) for _ in range(300))]),
        prefilter,
    ).to_pylist()
    assert all(flags[:200]) and sum(flags[200:]) < 15


def test_matching_handles_case_punctuation_and_missing_spaces():
    items = pa.array(
        ["Wie groß ist die Summe von zwei und drei?", "二加三等于多少请回答"]
    )
    texts = pa.array(
        [
            "So: «WIE GROSS ist,die summe\nvon | zwei—und drei»",
            "问题二加三等于多少请回答吧",
        ]
    )
    actual = cgk.find_items(texts, cgk.build_index(items, 0.0, 0.99, 8)).to_pylist()
    assert actual == [
        [{"item": 0, "edits": 0, "end_word": 10}],
        [{"item": 1, "edits": 0, "end_word": 12}],
    ]


def test_multi_block_benchmark_reports_each_match_once(spark, case):
    rows, items, matches = case
    config = decontamination.SearchConfig(block_bytes=1_500)
    actual = decontamination.find_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA), config
    )
    assert len(matches) > 15
    assert sort_rows(
        actual.select("doc_id", "item_id", "edits").collect()
    ) == sort_rows((row[0], item_id, edits) for row, item_id, edits in matches)


def test_flags_each_row_with_its_closest_item(spark, case):
    rows, items, matches = case
    actual = decontamination.flag_contaminated(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    ).collect()
    hits_per_row = [
        sorted(
            {
                (edits, item_id)
                for matched_row, item_id, edits in matches
                if matched_row == row
            }
        )
        for row in rows
    ]
    closest = [min(hits, default=(None, None))[::-1] for hits in hits_per_row]
    expected = [
        (row[0], bool(hits), len(hits), *best)
        for row, hits, best in zip(rows, hits_per_row, closest)
    ]
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_drop_contaminated_keeps_exactly_the_clean_rows(spark, case):
    rows, items, matches = case
    clean_df = decontamination.drop_contaminated(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert collect_original_rows(clean_df) == sort_rows(
        row for row in rows if row not in {match[0] for match in matches}
    )


def test_empty_benchmark_or_corpus_has_no_contamination(spark, case):
    rows, items, _ = case
    for docs, benchmark in ((rows, []), ([], items)):
        assert decontamination.find_contamination(
            documents(spark, docs), spark.createDataFrame(benchmark, ITEMS_SCHEMA)
        ).isEmpty()
