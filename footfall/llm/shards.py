"""Partition documents into bounded-size shards that exchange NumPy records through Spark shuffles.

Window-based deduplication emits a record for every few bytes of text. The texts are therefore shuffled
once, and every later step cogroups with that same shuffle. Each shard merges duplicate records before
sending them, so a key reaches its bucket at most once per shard, however many documents contain it.
All records from one shard to one bucket are serialized into a single row, called a message.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from footfall.arguments import require_integer
from footfall.llm.columns import column
from footfall.llm.texts import run_start_mask
from footfall.plans.bounded import union_all
from footfall.plans.parallel import parallelism

SHARD_BYTES = 8 << 20
SHARDS_PER_TASK = 32
# Added to each row's text size so that empty texts also count towards the shard size.
_ROW_OVERHEAD_BYTES = 32
# Smaller payloads are not worth compressing.
_MIN_COMPRESS_BYTES = 1024
_MESSAGE_SCHEMA = "shard int, sender int, n_records bigint, payload binary"


class ShardedCorpus:
    """Document ids and text bytes, hash-partitioned into shards of about ``shard_bytes``, with one bucket per shard.

    Callbacks receive a shard as an Arrow table with columns ``doc_id``, ``text`` and ``shard``.
    It is sorted by id, nulls last, and then by text, so positions within it are stable across
    steps and task retries.
    """

    def __init__(
        self, docs: DataFrame, id_column: str, text_column: str, shard_bytes: int
    ):
        require_integer("shard_bytes", shard_bytes, 1)
        df = docs.select(
            column(id_column).cast("long").alias("doc_id"),
            F.coalesce(column(text_column).cast("binary"), F.lit(b"")).alias("text"),
        )
        n_bytes = (
            df.agg(F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 1
        )
        min_shards = -(-n_bytes // shard_bytes)
        self.n_tasks = max(parallelism(docs), -(-min_shards // SHARDS_PER_TASK))
        self.n_shards = -(-min_shards // self.n_tasks) * self.n_tasks
        self._docs = df.withColumn(
            "shard", F.expr(f"int(pmod(xxhash64(doc_id, text), {self.n_shards}))")
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.withColumn("task", F.col("shard") % self.n_tasks).repartitionById(
            self.n_tasks, "task"
        )

    def _groups(self, df: DataFrame) -> GroupedData:
        return self._dealt(df).groupBy("task", "shard")

    def cogroup(
        self, df: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup the documents with ``df`` on the ``shard`` column and apply ``func`` to each pair of groups."""
        groups = self._groups(self._docs).cogroup(self._groups(df))
        return groups.applyInArrow(
            lambda docs, shard_rows: func(_sort_documents(docs), shard_rows), schema
        )

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *responses: DataFrame
    ) -> DataFrame:
        """Call ``func`` with each shard and that shard's responses from each given :meth:`answer` result."""
        if not responses:
            return self._groups(self._docs).applyInArrow(
                lambda docs: func(_sort_documents(docs)), schema
            )
        rounds = range(len(responses))

        def apply_with_responses(docs: pa.Table, messages: pa.Table) -> pa.Table:
            by_round = (
                messages.filter(pc.equal(messages["round"], index)) for index in rounds
            )
            return func(
                docs,
                *(
                    _deserialize_records(round_messages, np.uint32)[0]
                    for round_messages in by_round
                ),
            )

        tagged = union_all(
            responses[index].withColumn("round", F.lit(index)) for index in rounds
        )
        return self.cogroup(tagged, apply_with_responses, schema)

    def send(
        self, func: Callable[..., tuple[np.ndarray, np.ndarray]], *responses: DataFrame
    ) -> DataFrame:
        """Call ``func`` on each shard as in :meth:`apply` and serialize its records into messages.

        ``func`` must return ascending, uniformly distributed 64-bit keys and a record for each.
        Equal keys are routed to the same bucket.
        """
        n_buckets = np.uint64(self.n_shards)
        shift = np.uint64(32)

        def build_messages(docs: pa.Table, *shard_responses: np.ndarray) -> pa.Table:
            keys, records = func(docs, *shard_responses)
            return _serialize_records(
                records,
                ((keys >> shift) * n_buckets) >> shift,
                docs["shard"][0].as_py(),
            )

        return self.apply(build_messages, _MESSAGE_SCHEMA, *responses)

    def per_bucket(
        self,
        messages: DataFrame,
        dtype: np.dtype,
        func: Callable[[np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each bucket's records and their sender shard ids, in ascending sender order."""
        return self._groups(messages).applyInArrow(
            lambda bucket: func(*_deserialize_records(bucket, dtype)), schema
        )

    def answer(
        self,
        messages: DataFrame,
        dtype: np.dtype,
        func: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Apply ``func`` to each bucket and route its 32-bit response for each record back to the sender.

        A shard receives its responses in the order in which it sent the records.
        """

        def build_responses(bucket: pa.Table) -> pa.Table:
            records, senders = _deserialize_records(bucket, dtype)
            return _serialize_records(
                func(records).astype(np.uint32), senders, bucket["shard"][0].as_py()
            )

        # Repartition here so that all downstream consumers of these responses reuse one shuffle.
        return self._dealt(
            self._groups(messages).applyInArrow(build_responses, _MESSAGE_SCHEMA)
        )


def doc_ids_nulls_last(docs: pa.Table) -> np.ndarray:
    """Return a shard's document ids, replacing nulls with the maximum int64 so that they sort last."""
    return pc.fill_null(docs["doc_id"], np.iinfo(np.int64).max).to_numpy()


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _serialize_records(
    records: np.ndarray, receivers: np.ndarray, sender: int
) -> pa.Table:
    codec = pa.Codec("zstd", 1)
    bounds = np.append(np.flatnonzero(run_start_mask(receivers)), len(records))
    raw = records.tobytes()
    chunks = (
        raw[start:stop]
        for start, stop in pairwise((bounds * records.itemsize).tolist())
    )
    payloads = [
        (
            codec.compress(chunk, asbytes=True)
            if len(chunk) >= _MIN_COMPRESS_BYTES
            else chunk
        )
        for chunk in chunks
    ]
    return pa.table(
        {
            "shard": receivers[bounds[:-1]].astype(np.int32),
            "sender": np.full(len(payloads), sender, np.int32),
            "n_records": np.diff(bounds),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_records(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    codec, messages = pa.Codec("zstd"), messages.sort_by("sender")
    counts = messages["n_records"].to_numpy()
    raw = b"".join(
        (
            codec.decompress(payload, size, asbytes=True)
            if size >= _MIN_COMPRESS_BYTES
            else payload
        )
        for payload, size in zip(
            messages["payload"].to_numpy(), (counts * np.dtype(dtype).itemsize).tolist()
        )
    )
    return np.frombuffer(raw, dtype), np.repeat(messages["sender"].to_numpy(), counts)
