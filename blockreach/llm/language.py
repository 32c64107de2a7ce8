"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language sample, using a suffix automaton of the
sample that takes one step per byte. The phrase count, normalised by the text and sample sizes, estimates the text's
cross-entropy, and the language with the lowest estimate is predicted. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    greatest,
    length,
    lit,
    pmod,
    sort_array,
    substring,
    xxhash64,
)

from blockreach.functions.batches import with_optimizer_barrier, apply_arrow_kernel
from blockreach.llm.documents import repartition_if_small, row_as_struct, sanitized_text
from blockreach.llm.kernels import cross_parsing
from blockreach.llm.kernels.cross_parsing import LanguageReference
from blockreach.session import materialize

MIN_SCORE = 0.02
# In bits per byte. Text in a learned language costs from 2 to 4, random letters over 6, and another script over 8.
MAX_COST = 5.0

_LETTER = r"\p{L}"


def learn_languages(
    docs: DataFrame,
    max_passages: int = 192,
    passage_chars: int = 384,
    max_languages: int = 256,
) -> list[LanguageReference]:
    """Build one automaton per language, sorted by name, using only the ``lang`` and ``text`` columns.

    Each language's sample is bounded: one passage of ``passage_chars`` from each of up to ``max_passages`` distinct
    texts. Texts and passages are selected by text hash, so sampling is deterministic and duplicates count once. Rows
    with a null ``lang`` or no letters are ignored. Each language uses about 2 MB per task; exceeding ``max_languages``
    raises ``ValueError``.
    """
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    labelled = labelled.select("lang", "text", xxhash64("text").alias("draw"))
    # Use one hash bucket per passage to avoid shuffling a whole language to a single task.
    sample_keys = labelled.groupBy("lang", pmod("draw", lit(max_passages))).agg(
        F.min("draw").alias("draw")
    )
    sample_keys = materialize(sample_keys.select("lang", "draw"))
    if (n_languages := sample_keys.select("lang").distinct().count()) > max_languages:
        raise ValueError(
            f"the column lang has {n_languages} values; raise max_languages if they all are languages"
        )

    start = 1 + pmod("draw", greatest(length("text") - passage_chars + 1, lit(1))).cast(
        "int"
    )
    sampled_docs = labelled.join(broadcast(sample_keys), ["lang", "draw"], "left_semi")
    passages = sampled_docs.select(
        "lang", substring(sanitized_text(), start, passage_chars).alias("passage")
    )
    samples = passages.groupBy("lang").agg(
        array_join(sort_array(collect_set("passage")), " ").alias("sample")
    )
    automaton = apply_arrow_kernel(
        cross_parsing.build_automata, "struct<size: bigint, edges: binary>", "sample"
    )
    automaton_rows = samples.select("lang", automaton).collect()
    return sorted(
        LanguageReference(lang, size, bytes(edges))
        for lang, (size, edges) in automaton_rows
    )


def identify_languages(
    docs: DataFrame, references: list[LanguageReference]
) -> DataFrame:
    """Predict each document's language and return ``doc_id``, ``lang_pred`` and ``score``.

    The score, from 0 to 1, is the fraction of bits that the best language saves over the second best or over raw bytes.
    Ties resolve to the first language with score 0. A text that is null or has no letters gets ``und`` with score 0,
    as does every text when ``references`` is empty. Empty input returns no rows.
    """
    predictions = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", _predict_language(references).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.lang_pred", "verdict.score")


def drop_unidentified(
    docs: DataFrame,
    references: list[LanguageReference],
    min_score: float = MIN_SCORE,
    max_cost: float = MAX_COST,
) -> DataFrame:
    """Return the rows, unchanged, whose text contains a letter and matches a learned language.

    A text matches if its best language costs at most ``max_cost`` bits per byte, regardless of the margin, so similar
    languages do not cause it to be dropped. A higher-cost text, such as a list of names, is kept only if it reaches
    ``min_score``. If ``references`` is empty, scoring is skipped and any text containing a letter is kept.
    """
    docs_with_letters = repartition_if_small(docs).filter(col("text").rlike(_LETTER))
    if not references:
        return docs_with_letters
    scored = docs_with_letters.select(
        row_as_struct(),
        with_optimizer_barrier(_predict_language(references)).alias("verdict"),
    )
    return scored.filter(
        (col("verdict.cost") <= max_cost) | (col("verdict.score") >= min_score)
    ).select("row.*")


def _predict_language(references: list[LanguageReference]) -> Column:
    return_type = "struct<lang_pred: string, score: double, cost: double>"
    return apply_arrow_kernel(
        cross_parsing.identify, return_type, sanitized_text(), references=references
    )
