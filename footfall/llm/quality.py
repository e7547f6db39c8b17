"""Document quality filtering with two heuristic rules and a gradient-boosted tree model over text statistics."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.arguments import require_integer
from footfall.llm.boosting import Forest, fit_forest
from footfall.llm.columns import column, text_udf, text_or_empty, with_struct_fields
from footfall.llm.statistics import compute_text_statistics
from footfall.plans.bounded import lookup_join
from footfall.plans.ranking import top_rows
from footfall.plans.scratch import materialize_with_count

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Ratio features as (numerator, denominator, monotonic constraint). Increasing a feature can only lower the
# score (-1) or only raise it (1), so texts outside the range of the training data still score sensibly.
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_other_signs", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_short_words", "n_words", 1),
    ("n_distinct_words", "n_words", 0),
    ("n_stops", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)
_ASSESSMENT_SCHEMA = (
    ", ".join(f"{name} bigint" for name in BASE_COUNTS)
    + ", base_failed boolean, kept boolean, score double"
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labels: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> Forest:
    """Fit the quality model on at most ``max_labels`` labelled documents, sampled by id hash.

    A label is 1 for a good document and 0 for a bad one. Null ids, null labels and labels without a
    matching document are ignored. Labels and features are averaged over rows with the same id.
    With no labelled documents, the model scores every text 0.5 and rejects none at the default threshold.
    """
    require_integer("max_labels", max_labels, 1)
    texts = docs.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    doc_labels = labels.select(
        column(id_column).alias("id"),
        column(label_column).cast("double").alias("label"),
    ).dropna()
    doc_labels = (
        doc_labels.groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
    )
    sample, n_labels = materialize_with_count(
        top_rows(doc_labels, [F.xxhash64("id"), "id"], max_labels, "place")
    )

    def extract_features(batch: pa.Array) -> pa.Array:
        return pa.array(
            list(_build_feature_matrix(compute_text_statistics(batch))),
            pa.list_(pa.float64()),
        )

    features = text_udf(partial(map, extract_features), "array<double>")("text")
    labelled = lookup_join(texts, sample, n_labels, ["id"]).select(
        "place", "label", features.alias("features")
    )
    means = [F.avg(F.col("features")[index]) for index in range(len(FEATURES))]
    _, label, *columns = (
        labelled.groupBy("place", "label")
        .agg(*means)
        .toArrow()
        .sort_by("place")
        .columns
    )
    return fit_forest(
        np.column_stack(columns),
        label.to_numpy(),
        [constraint for *_, constraint in FEATURES],
    )


def assess_quality(
    docs: DataFrame, model: Forest, *, threshold: float = 0.5, text_column: str = "text"
) -> DataFrame:
    """Score each full text and append the base counts, ``base_failed``, ``kept`` and ``score`` as columns.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points and
    ``n_symbols`` the characters ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` the words in eight-word windows that occur more than once.
    The base check fails with fewer than 20 words or more than 30% repeated words. A document is kept
    if it passes that check and its score is at least ``threshold``.

    A null text has no words and fails. Rows are scored independently without a shuffle, so duplicate
    rows get identical results and empty input gives empty output. Other columns pass through, nulls
    included, unless a new column of the same name replaces them.
    """

    def assess_batch(batch: pa.Array) -> pa.Array:
        counts = compute_text_statistics(batch)
        n_words = counts["n_words"]
        score = model.probabilities(_build_feature_matrix(counts))
        failed = (n_words < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        fields = {name: counts[name] for name in BASE_COUNTS}
        fields |= {
            "base_failed": failed,
            "kept": ~failed & (score >= threshold),
            "score": score,
        }
        return pa.record_batch(fields).to_struct_array()

    return with_struct_fields(
        docs,
        text_udf(partial(map, assess_batch), _ASSESSMENT_SCHEMA)(
            text_or_empty(text_column)
        ),
    )


def _build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator, _ in FEATURES
        ]
    )
