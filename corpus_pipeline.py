"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of standard tables, and
processes the full output of the previous stage. All but the last return the ``documents`` schema, so
extra columns are dropped immediately and cannot collide with those a stage adds. Nulls in the document
columns pass through, texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.bpe import encode_texts
from footfall.llm.mixing import mix_sources
from footfall.llm.near_dedup import drop_near_duplicates
from footfall.llm.pii import fit_pii_model, redact_pii
from footfall.llm.quality import assess_quality, fit_quality_model
from footfall.llm.tables import (
    DOCUMENT_COLUMNS,
    read_corpus_table,
    load_default_tokenizer,
)
from footfall.plans.scratch import new_scratch_path
from footfall.sources.tables import write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the quality rules, including null and empty ones. The tree model trains on ``labels``."""
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return assess_quality(docs, model).filter("kept").select(*DOCUMENT_COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated rows, exact duplicates and near-duplicates, keeping the lowest id in each group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for each modified text."""
    redacted_df = redact_pii(docs, fit_pii_model(docs))
    n_chars = F.expr("if(redacted != text, bigint(length(redacted)), n_chars)")
    return redacted_df.withColumns(
        {"n_chars": n_chars, "text": F.col("redacted")}
    ).select(*DOCUMENT_COLUMNS)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. A document appears once per epoch that samples it."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. A null text produces no tokens."""
    encoded_df = encode_texts(
        docs.select(*DOCUMENT_COLUMNS), load_default_tokenizer(spark)
    )
    return encoded_df.drop("text").withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate_documents),
    ("pii", redact_documents),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to the shared scratch directory and read back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
