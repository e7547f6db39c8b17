r"""Format conversations for training by packing their turns into prefix trees.

Each turn is rendered as ``<turn>role<text>text</turn>``. Roles and texts are escaped by doubling each
backslash and inserting a backslash after the ``<`` of any of these three markers. This keeps the markers
unambiguous and makes the format reversible.

Conversations that share a first turn are range-partitioned and sorted by their turns. This puts them in
depth-first order of their prefix tree and avoids skew when a first turn is very common. All others stay
in the partition where their turns were aggregated. A single pass then splits the sorted conversations
into size-limited trees, each storing the tokens of a shared turn only once. Position ids and attention
intervals give every token exactly the context it would have in any of its conversations on its own.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, pairwise, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.arguments import require_integer
from footfall.llm.bpe import BpeCodec
from footfall.llm.columns import text_or_empty
from footfall.llm.texts import (
    SLICE_BYTES,
    iter_batch_ranges,
    byte_view,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    segment_sum,
)
from footfall.plans.bounded import arrow_schema, split_by_group_size, union_all
from footfall.plans.parallel import parallelism
from footfall.plans.ranking import with_group_row_number

MARKERS = TURN, TEXT, END = "<turn>", "<text>", "</turn>"
# Duplicate conversations add no tokens to a tree, so the conversation count needs a separate limit.
TREE_CONVERSATIONS = 4096
TURNS_PER_PART = 1024

# Within a task, a turn is stored as the raw bytes of these records, which are cheap to compare and concatenate.
_TOKEN_DTYPE = np.dtype([("id", "<i4"), ("trained", "?")])
_INTERVALS_TYPE = "array<struct<start: int, end: int>>"
TREE_SCHEMA = (
    "token_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    f"nodes array<struct<start: int, end: int, parent: int, ancestors: {_INTERVALS_TYPE}>>, "
    "conversations array<struct<conv_id: bigint, part: int, node: int>>"
)
_DECODED_SCHEMA = "conv_id bigint, part int, formatted string, turns array<struct<role: string, text: string>>, loss_text string"


def format_conversations(
    turns: DataFrame,
    tokenizer: Broadcast,
    *,
    max_tokens: int = 16_384,
    max_turns: int = TURNS_PER_PART,
    trained_role: str = "assistant",
) -> DataFrame:
    """Build prefix trees, one per row, from a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``token_ids`` holds the turns in depth-first order, ``position_ids`` counts from the root, and
    ``loss_mask`` marks the text tokens of ``trained_role``. ``nodes`` has one entry per turn: its token
    range, its parent (-1 for the root) and the token intervals of its ``ancestors``. A token attends to
    those intervals and causally to its own turn. ``conversations`` maps each conversation to its last node.

    A new tree starts when ``max_tokens`` would be exceeded and at the start of each partition, and repeats
    the shared turns. Nothing is truncated: a conversation over ``max_tokens`` gets its own tree, and one
    with more than ``max_turns`` turns is split into numbered parts, each starting at position 0.

    Null roles and texts are treated as empty. Rows with a null ``conv_id`` form one conversation. Turns are
    ordered by ``turn`` (nulls last), then role and text, and duplicate rows become repeated turns. Other
    columns are ignored, and empty input produces no trees.
    """
    require_integer("max_tokens", max_tokens, 1)
    require_integer("max_turns", max_turns, 1)
    normalized_df = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("key"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    sort_columns, (short_df, long_df) = normalized_df.columns[1:], split_by_group_size(
        normalized_df, ["key"], max_turns
    )
    numbered_dfs = [short_df.withColumn("place", F.lit(0))]
    if long_df is not None:
        numbered_dfs.append(
            with_group_row_number(long_df, ["key"], sort_columns, "place")
        )
    group_key = F.expr(f"struct(key.conv_id, int(place div {max_turns}) AS part)")
    grouped = union_all(numbered_dfs).withColumn("key", group_key).groupBy("key")
    conversations = grouped.agg(
        F.sort_array(F.collect_list(F.struct(*sort_columns))).alias("turns")
    )
    rendered_df = _sort_depth_first(conversations).withColumn(
        "turns", F.transform("turns", _render_turn)
    )
    trained_header = f"{TURN}{escape(trained_role)}{TEXT}"
    schema = arrow_schema(TREE_SCHEMA)

    def build_tree_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _batch_trees(
            _build_trees(
                _encode_conversations(
                    batches, BpeCodec(tokenizer, match_special=False), trained_header
                ),
                max_tokens,
            ),
            schema,
        )

    return rendered_df.mapInArrow(build_tree_batches, TREE_SCHEMA)


def decode_conversations(trees: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Reconstruct each conversation part from the tokens that its last turn attends to.

    Returns ``conv_id``, ``part``, the ``formatted`` text, the unescaped ``turns``, and ``loss_text``,
    which holds all unescaped text selected by the loss mask.
    """
    return trees.mapInArrow(
        partial(
            _decode_tree_batches,
            tokenizer=tokenizer,
            schema=arrow_schema(_DECODED_SCHEMA),
        ),
        _DECODED_SCHEMA,
    )


_ESCAPES = {"\\": "\\\\"} | {marker: f"{marker[0]}\\{marker[1:]}" for marker in MARKERS}
_ESCAPE_PATTERN = r"(?s)\\(.)"


def escape(text: str) -> str:
    """Escape backslashes and chat template markers in a role or text."""
    for literal, escaped in _ESCAPES.items():
        text = text.replace(literal, escaped)
    return text


def unescape(text: str) -> str:
    """Reverse the escaping applied by :func:`escape`."""
    return re.sub(_ESCAPE_PATTERN, r"\1", text)


def _render_turn(turn: Column) -> Column:
    """Render a turn as header, text and footer, tokenized separately so the loss mask never splits a token."""
    role, text = turn["role"], turn["text"]
    for literal, escaped in _ESCAPES.items():
        role, text = (
            F.replace(value, F.lit(literal), F.lit(escaped)) for value in (role, text)
        )
    return F.array(F.concat(F.lit(TURN), role, F.lit(TEXT)), text, F.lit(END))


def _turn_fingerprint(turn: Column) -> Column:
    """Hash a turn for partitioning and sorting. Collisions are safe: turns merge only if their tokens are equal."""
    return F.xxhash64(turn["role"], turn["text"])


def _sort_depth_first(conversations: DataFrame) -> DataFrame:
    """Range-partition and sort conversations that share a first turn, without reshuffling the others' text.

    This is a single query plan with a non-null key, so all of its branches reuse the same shuffle.
    """
    flat_df = conversations.select("key", "key.*", "turns")
    first_turn_counts = flat_df.groupBy(_turn_fingerprint(F.col("turns")[0])).agg(
        F.expr("count(*) AS n"),
        F.expr("struct(min(conv_id) AS conv_id, min(part) AS part) AS key"),
    )
    flagged_df = flat_df.join(
        first_turn_counts.filter("n = 1").select("key", "n").hint("shuffle_hash"),
        "key",
        "left",
    )
    unique_df, shared_df = (
        flagged_df.filter(condition).select("conv_id", "part", "turns")
        for condition in ("n IS NOT NULL", "n IS NULL")
    )
    sort_keys = [F.transform("turns", _turn_fingerprint), "conv_id", "part"]
    return unique_df.union(
        shared_df.repartitionByRange(
            parallelism(shared_df), *sort_keys
        ).sortWithinPartitions(*sort_keys)
    )


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(lists.value_lengths().to_numpy())


def _encode_conversations(
    batches: Iterator[pa.RecordBatch], codec: BpeCodec, trained_header: str
) -> Iterator[tuple]:
    """Yield the id, part number and tokenized turns of each conversation."""
    for batch in batches:
        segments = batch["turns"].flatten().flatten()
        offsets = 3 * _list_offsets(batch["turns"])
        for row_start, row_stop in iter_batch_ranges(
            byte_view(segments)[1][offsets], SLICE_BYTES
        ):
            rows = batch[row_start:row_stop]
            row_segments = segments[offsets[row_start] : offsets[row_stop]]
            ids = codec.encode(row_segments)
            is_trained = np.roll(np.asarray(pc.equal(row_segments, trained_header)), 1)
            token_offsets = _list_offsets(ids)
            tokens = np.empty(token_offsets[-1], _TOKEN_DTYPE)
            tokens["id"], tokens["trained"] = ids.values.to_numpy(), np.repeat(
                is_trained, np.diff(token_offsets)
            )
            token_bytes = tokens.tobytes()
            turns = (
                token_bytes[start:end]
                for start, end in pairwise(
                    (token_offsets[::3] * _TOKEN_DTYPE.itemsize).tolist()
                )
            )
            columns = rows["conv_id"], rows["part"], rows["turns"].value_lengths()
            for conv_id, part, n_turns in zip(
                *(values.to_pylist() for values in columns)
            ):
                yield conv_id, part, list(islice(turns, n_turns))


class _PrefixTree:
    """A prefix tree built in depth-first order. ``path`` holds the node indices of the latest conversation."""

    def __init__(self):
        self.turns = []
        self.first_positions = []
        self.nodes = []
        self.n_tokens = 0
        self.conversations, self.path = [], []

    def shared_turns(self, turns: list[bytes]) -> int:
        return sum(
            takewhile(
                bool, (turn == self.turns[node] for turn, node in zip(turns, self.path))
            )
        )

    def add_turn(self, turn: bytes) -> None:
        parent = -1
        ancestors = []
        position = 0
        turn_length = len(turn) // _TOKEN_DTYPE.itemsize
        if self.path:
            parent = self.path[-1]
            start, end, _, ancestors = self.nodes[parent]
            is_contiguous = bool(ancestors) and ancestors[-1][1] == start
            ancestors = (
                [*ancestors[:-1], (ancestors[-1][0], end)]
                if is_contiguous
                else [*ancestors, (start, end)]
            )
            position = self.first_positions[parent] + end - start
        self.path.append(len(self.nodes))
        self.turns.append(turn)
        self.first_positions.append(position)
        self.nodes.append(
            (self.n_tokens, self.n_tokens + turn_length, parent, ancestors)
        )
        self.n_tokens += turn_length


def _build_trees(
    conversations: Iterable[tuple], max_tokens: int
) -> Iterator[_PrefixTree]:
    tree = _PrefixTree()
    for conv_id, part, turns in conversations:
        prefix_length = tree.shared_turns(turns)
        n_new_tokens = sum(map(len, turns[prefix_length:])) // _TOKEN_DTYPE.itemsize
        is_full = (
            n_new_tokens
            and tree.n_tokens + n_new_tokens > max_tokens
            or len(tree.conversations) >= TREE_CONVERSATIONS
        )
        if tree.nodes and (is_full or not prefix_length):
            yield tree
            tree, prefix_length = _PrefixTree(), 0
        del tree.path[prefix_length:]
        for turn in turns[prefix_length:]:
            tree.add_turn(turn)
        tree.conversations.append((conv_id, part, tree.path[-1]))
    if tree.nodes:
        yield tree


def _batch_trees(
    trees: Iterable[_PrefixTree], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group trees into record batches of roughly ``SLICE_BYTES``."""
    buffer, n_bytes = [], 0
    for tree in trees:
        buffer.append(tree)
        n_bytes += _TOKEN_DTYPE.itemsize * tree.n_tokens + 16 * len(tree.conversations)
        if n_bytes >= SLICE_BYTES:
            yield _to_record_batch(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield _to_record_batch(buffer, schema)


def _to_record_batch(trees: list[_PrefixTree], schema: pa.Schema) -> pa.RecordBatch:
    turns = [turn for tree in trees for turn in tree.turns]
    tokens = np.frombuffer(b"".join(turns), _TOKEN_DTYPE)
    turn_lengths = np.array(list(map(len, turns))) // _TOKEN_DTYPE.itemsize
    positions = expand_ranges(
        np.array([start for tree in trees for start in tree.first_positions]),
        turn_lengths,
    ).astype(np.int32)
    offsets = lengths_to_offsets([tree.n_tokens for tree in trees]).astype(np.int32)
    token_columns = (
        pa.ListArray.from_arrays(offsets, values.copy())
        for values in (tokens["id"], positions, tokens["trained"])
    )
    nodes = [tree.nodes for tree in trees]
    conversations = [tree.conversations for tree in trees]
    return pa.record_batch([*token_columns, nodes, conversations], schema=schema)


def _attention_intervals(
    trees: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token intervals each last turn attends to: batch-relative starts, lengths and per-conversation offsets."""
    tree_indices = offsets_to_segment_ids(_list_offsets(trees["conversations"]))
    last_nodes = trees["conversations"].flatten().field("node").to_numpy()
    leaves = (
        trees["nodes"]
        .flatten()
        .take(_list_offsets(trees["nodes"])[tree_indices] + last_nodes)
    )
    ancestors, offsets = leaves.field("ancestors").flatten(), _list_offsets(
        leaves.field("ancestors")
    )
    starts, ends = (
        np.insert(
            ancestors.field(name).to_numpy(), offsets[1:], leaves.field(name).to_numpy()
        )
        for name in ("start", "end")
    )
    offsets += np.arange(len(offsets))
    return (
        starts
        + _list_offsets(trees["token_ids"])[
            tree_indices[offsets_to_segment_ids(offsets)]
        ],
        ends - starts,
        offsets,
    )


def _unescape_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _ESCAPE_PATTERN, r"\1")


def _parse_turns(formatted: pa.Array) -> pa.ListArray:
    """Parse formatted conversations into lists of (role, text) structs."""
    segments = pc.split_pattern(formatted, END)
    turns = segments.flatten().filter(pc.starts_with(segments.flatten(), TURN))
    role_text_pairs = pc.split_pattern(
        pc.utf8_slice_codeunits(turns, len(TURN)), TEXT, max_splits=1
    )
    turn_structs = pa.StructArray.from_arrays(
        [_unescape_texts(pc.list_element(role_text_pairs, i)) for i in (0, 1)],
        ["role", "text"],
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(segments.value_lengths().to_numpy() - 1).astype(np.int32),
        turn_structs,
    )


def _decode_tree_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    codec = BpeCodec(tokenizer)
    for trees in batches:
        ids, loss_mask = (
            np.asarray(trees[name].flatten()) for name in ("token_ids", "loss_mask")
        )
        conversations, (starts, lengths, interval_offsets) = trees[
            "conversations"
        ].flatten(), _attention_intervals(trees)
        offsets = lengths_to_offsets(lengths)[interval_offsets]
        for start, stop in iter_batch_ranges(
            offsets, SLICE_BYTES // _TOKEN_DTYPE.itemsize
        ):
            interval_slice = slice(interval_offsets[start], interval_offsets[stop])
            local_offsets = offsets[start : stop + 1] - offsets[start]
            indices = expand_ranges(starts[interval_slice], lengths[interval_slice])
            formatted = codec.decode(ids[indices], local_offsets)
            loss_text = codec.decode(
                ids[indices[loss_mask[indices]]],
                lengths_to_offsets(segment_sum(loss_mask[indices], local_offsets)),
            )
            keys = (
                conversations[start:stop].field(name) for name in ("conv_id", "part")
            )
            yield pa.record_batch(
                [*keys, formatted, _parse_turns(formatted), _unescape_texts(loss_text)],
                schema=schema,
            )
