"""Loaders for the standard corpus tables and the default tokenizer."""

import os

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from footfall.llm.bpe import load_tokenizer
from footfall.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``conversations`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Broadcast:
    """Load and broadcast the 50,257-token byte-level BPE from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return load_tokenizer(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
