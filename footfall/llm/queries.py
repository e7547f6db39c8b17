"""Predefined ``(spark, folder)`` queries that each run an operator on a full standard table.

Most return digests instead of the operator's large outputs, which makes runs cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.bpe import encode_texts
from footfall.llm.mixing import mix_sources
from footfall.llm.near_dedup import cluster_near_duplicates
from footfall.llm.pii import find_pii, fit_pii_model
from footfall.llm.pii_rules import BASE_KINDS
from footfall.llm.quality import assess_quality, fit_quality_model
from footfall.llm.substring_dedup import remove_repeated_passages
from footfall.llm.suffix_dedup import remove_repeated_bytes
from footfall.llm.tables import read_corpus_table, load_default_tokenizer
from footfall.llm.top_k import exact_top_k, quantize


def _read_document_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mix sources by temperature sampling, returning a document once for each epoch that selects it."""
    mixed = mix_sources(
        read_corpus_table(spark, folder, "documents").select("doc_id", "source", "text")
    )
    return mixed.drop("text")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarise the result per document."""
    return remove_repeated_bytes(_read_document_texts(spark, folder), 50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_texts(
        _read_document_texts(spark, folder),
        load_default_tokenizer(spark),
        round_trip=True,
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(btrim(to_json(token_ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, v.vec_id,
               coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, v.vector)]), 0)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id % 100 = 0 AND q.vec_id != v.vec_id)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 10"""


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbours of every hundredth embedding by fixed-point inner product, excluding self-matches."""
    vectors = quantize(read_corpus_table(spark, folder, "embeddings"), 1024)
    return exact_top_k(vectors, vectors.filter("vec_id % 100 = 0"), 10)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans in each document, with counts and a digest of the rule-based matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = _read_document_texts(spark, folder)
    base_spans = F.filter("spans", lambda span: span.base)
    return find_pii(docs, fit_pii_model(docs)).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(spans, s -> s.base AND s.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the heuristic rules and a model fitted on ``labels``."""
    docs = _read_document_texts(spark, folder)
    return assess_quality(
        docs, fit_quality_model(docs, read_corpus_table(spark, folder, "labels"))
    ).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word windows that occur in an earlier document and summarise the result per document."""
    deduplicated = remove_repeated_passages(_read_document_texts(spark, folder), 50)
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(_read_document_texts(spark, folder))
