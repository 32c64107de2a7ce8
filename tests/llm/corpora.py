"""Small synthetic test corpora generated from random syllables."""

import random

import pyarrow as pa

SYLLABLES = {
    "aa": "ka ra ta mo ni lu pe so vi de ba ko".split(),
    "bb": "sch ung keit ber ach ö pf zu lich ein tz ü".split(),
    "cc": "ль но ст ка ви пре до ра ми ше".split(),
}
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row count size rank score fingerprint copies rate words data ref part start kept spans a.b".split()


def generate_text(rng, n_words, lang="aa"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng, text, n_edits):
    """Apply `n_edits` random word substitutions, insertions or deletions to the text."""
    words = text.split()
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + n_deleted] = [f"x{rng.randrange(10**9)}"] * n_inserted
    return " ".join(words)


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and ids."""
    rng = random.Random(99)
    duplicate_row = (9005, generate_text(rng, 70), "aa", "web")
    return [
        (9000, None, "aa", "web"),
        (9001, "", None, "web"),
        (9002, " \n\t\x0b\r ", "aa", None),
        (9003, "12 345 !!", "aa", "web"),
        (9004, generate_text(rng, 30_000), "aa", "books"),
        duplicate_row,
        duplicate_row,
        (9006, generate_text(rng, 60), "aa", "web"),
        (9006, generate_text(rng, 60), "aa", "web"),
        (9007, "z" * 20_000, None, "web"),
        (9008, "é 漢字 🙂\x00 é ΟΔΟΣ İ", None, None),
        (-(2**63), generate_text(rng, 55), "aa", "web"),
        (None, generate_text(rng, 80), "aa", "web"),
        (None, None, None, None),
    ]


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text, ...) rows, adding extra columns to test for name collisions."""
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table)


def collect_original_rows(df):
    """Assert that the extra columns are unchanged, then return the sorted rows without them."""
    assert df.columns == [*SCHEMA.names, *CONFLICTING_COLUMNS]
    rows = df.collect()
    assert all(list(row[len(SCHEMA) :]) == CONFLICTING_COLUMNS for row in rows)
    return sort_rows(row[: len(SCHEMA)] for row in rows)


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
