"""Fill-in-the-middle (FIM) transformation for training left-to-right models on infilling (Bavarian et al., 2022).

Each text is split into prefix, middle and suffix, and the middle is moved to the end. Split points and forms are
derived from a hash of the seed and document ID, so results are deterministic across reruns, duplicate rows and
partitionings. A wavelet matrix counts the units and locates the split points; built-in functions reorder the segments
without a shuffle.
"""

from __future__ import annotations

import itertools
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    expr,
    length,
    lit,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from blockreach.functions.batches import with_optimizer_barrier, apply_arrow_kernel
from blockreach.llm.documents import repartition_if_small, sanitized_text
from blockreach.llm.kernels import wavelet


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that mark the start of each segment.

    Tokens must not overlap themselves or each other, or the output could be parsed incorrectly.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        is_nested = any(a in b for a, b in itertools.permutations(tokens, 2))
        proper_prefixes = [
            token[:size] for token in tokens for size in range(1, len(token))
        ]
        if is_nested or any(token.endswith(tuple(proper_prefixes)) for token in tokens):
            raise ValueError(
                f"no sentinel may hold another, or end as one begins; got {tokens}"
            )


def fill_in_middle(
    docs: DataFrame,
    unit: str = "char",
    rate_percent: int = 90,
    suffix_first_percent: int = 20,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply the FIM transformation, returning each row's ``doc_id``, unit count ``n``, ``form`` and ``output`` text.

    Texts are split at unit boundaries: code points (``char``), words with their trailing whitespace, or lines.
    ``rate_percent`` of the texts are transformed, and ``suffix_first_percent`` of those use ``spm`` (suffix, prefix,
    middle) instead of ``psm``. ``prefix_chars`` and ``middle_chars`` are segment lengths in code points. The remaining
    texts are ``plain`` with null lengths, as is any text that is empty, null or contains a sentinel. A null ID is
    hashed as an empty string.
    """
    if unit not in wavelet.UNIT_CLASSES:
        raise ValueError(
            f"the unit must be one of {', '.join(wavelet.UNIT_CLASSES)}, got {unit!r}"
        )
    if not (0 <= rate_percent <= 100 and 0 <= suffix_first_percent <= 100):
        raise ValueError(
            f"percentages run from 0 to 100, got {rate_percent} and {suffix_first_percent}"
        )
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    texts = repartition_if_small(
        docs.select("doc_id", sanitized_text().alias("text"), digest.alias("digest"))
    )
    split_hash_a, split_hash_b, rate_hash, form_hash = (
        conv(substring("digest", 8 * n + 1, 8), 16, 10).cast("bigint") for n in range(4)
    )
    is_plain = (col("text") == "") | (rate_hash % 100 >= rate_percent)
    for token in astuple(sentinels):
        is_plain |= col("text").contains(token)
    form = (
        when(is_plain, "plain")
        .when(form_hash % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    split_schema = "struct<n: bigint, first: bigint, second: bigint>"
    split_points = apply_arrow_kernel(
        wavelet.cuts, split_schema, "text", split_hash_a, split_hash_b, unit=unit
    )
    split_docs = texts.select(
        "doc_id", "text", form.alias("form"), split_points.alias("cuts")
    ).select("*", "cuts.*")

    bounds = {
        "prefix": "1, first",
        "middle": "first + 1, second - first",
        "suffix": "second + 1",
    }
    segments = struct(
        *[
            expr(f"string(substring(binary(text), {span})) AS {name}")
            for name, span in bounds.items()
        ]
    )
    split_docs = split_docs.withColumn(
        "pieces", with_optimizer_barrier(when(col("form") != "plain", segments))
    )
    prefix, middle, suffix = (
        concat(lit(getattr(sentinels, name)), f"pieces.{name}") for name in bounds
    )
    output = (
        when(col("form") == "psm", concat(prefix, suffix, middle))
        .when(col("form") == "spm", concat(suffix, prefix, middle))
        .otherwise(col("text"))
    )
    lengths = [
        length(f"pieces.{name}").cast("bigint").alias(f"{name}_chars")
        for name in ("prefix", "middle")
    ]
    return split_docs.select("doc_id", "n", "form", *lengths, output.alias("output"))


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Invert ``fill_in_middle``, reconstructing the original text from only its output and form."""

    def extract_between(start_token: str, end_token: str) -> Column:
        return substring_index(substring_index(output, end_token, 1), start_token, -1)

    def reconstruct(after_prefix: str, after_suffix: str) -> Column:
        middle = substring_index(output, sentinels.middle, -1)
        return concat(
            extract_between(sentinels.prefix, after_prefix),
            middle,
            extract_between(sentinels.suffix, after_suffix),
        )

    return (
        when(form == "psm", reconstruct(sentinels.suffix, sentinels.middle))
        .when(form == "spm", reconstruct(sentinels.middle, sentinels.prefix))
        .otherwise(output)
    )
