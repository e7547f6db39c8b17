"""Near-duplicate detection with Order MinHash and banded alignment.

Two texts are linked if they share a sketch and the edit similarity of their shingle sequences meets
the threshold. Clusters are the connected components of these links, computed without enumerating
every pair in a bucket:

1. Deduplicate exact copies into a single node.
2. Align each node with the most central node that shares a sketch with it. This connects most of a
   near-duplicate group, regardless of its size, with one alignment per member.
3. Find unresolved buckets, which still contain multiple clusters. Prune members that have too many
   shingles absent from all other unresolved members to meet the threshold. This removes, for example,
   documents that only quote the same passage.
4. Compare the remaining nodes outside a bucket's central cluster with all members of that bucket, in
   tiles of bounded size. Each tile emits only links that merge clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.arguments import require_integer
from footfall.llm.alignment import max_allowed_edits, is_similar
from footfall.llm.columns import column, text_udf, text_or_empty
from footfall.llm.components import ConnectedComponents
from footfall.llm.order_minhash import (
    hash_shingle_occurrences,
    order_minhash_sketches,
    shingle_sequences,
)
from footfall.llm.stored import stored
from footfall.llm.texts import (
    SLICE_BYTES,
    iter_batch_ranges,
    byte_view,
    factorize,
    lengths_to_offsets,
    expand_ranges,
    segment_sum,
)
from footfall.plans.bounded import lookup_join
from footfall.plans.parallel import apply_per_group, parallelism
from footfall.plans.ranking import top_per_group
from footfall.plans.scratch import materialize
from footfall.plans.skew import salted_join

# Text size budget for each side of a tile. Each node adds _NODE_BYTES of overhead to cap the node count.
TILE_BYTES = 1 << 21
_NODE_BYTES = 2048
# Broadcast size of a document key, in 8-byte values.
_HASHES_PER_SKETCH = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    Similarity is ``1 - edit_distance / max_length`` over two shingle sequences. Texts that differ by
    local edits and have similarity exactly at the threshold ``t`` share a given sketch with a
    probability of about ``(t / (2 - t)) ** picks``. The defaults miss about 2 in 10,000 such pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_sketches: int = 24
    picks: int = 3

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {self.threshold!r}"
            )
        for name in ("shingle_words", "n_sketches", "picks"):
            require_integer(name, getattr(self, name), 1)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id`` and ``kept`` for each input row.

    ``kept`` marks the document with the smallest id in its cluster, and that id is the ``class_id``.
    Full texts are compared, ignoring case and the type and amount of whitespace.

    Null, empty and blank texts form one cluster, and a text shorter than a shingle matches only equal
    texts. Null ids sort last, and ties between equal ids are broken by a digest of the text. Rows with
    the same id and text get the same result. Other columns are ignored, and empty input produces an
    empty result.
    """
    return _assign_clusters(docs, similarity, id_column, text_column).select(
        "key.doc_id", "class_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return exactly one row per cluster from :func:`cluster_near_duplicates`, with all columns unchanged."""
    kept_keys = (
        _assign_clusters(docs, similarity, id_column, text_column)
        .filter("kept")
        .select("key")
        .distinct()
    )
    keyed_docs = docs.select(_key(id_column, text_column), F.struct("*").alias("row"))
    unique_docs = top_per_group(
        keyed_docs, ["key"], [F.xxhash64(F.col("row").cast("string"))], 1, "place"
    )
    return unique_docs.join(kept_keys, "key", "left_semi").select("row.*")


def _key(id_column: str, text_column: str) -> Column:
    """Build a sortable document key. The document with the smallest key in a cluster is kept."""
    doc_id = column(id_column).cast("long")
    digest = F.unhex(F.sha2(text_or_empty(text_column), 256).substr(1, 32))
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), digest.alias("digest")
    ).alias("key")


def _assign_clusters(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    keyed_docs = docs.select(
        _key(id_column, text_column), text_or_empty(text_column).alias("text")
    )
    sketch_udf = text_udf(
        partial(map, partial(_compute_sketches, similarity=similarity)), "array<bigint>"
    )
    doc_sketches = materialize(
        keyed_docs.select("key", sketch_udf("text").alias("sketches"))
    )
    nodes = doc_sketches.groupBy("key.digest", "sketches").agg(
        F.min("key").alias("key"), F.count("*").alias("n_rows")
    )
    nodes, _ = stored(
        nodes.withColumn("node", F.monotonically_increasing_id()), "16 * size(sketches)"
    )

    members, n_members = stored(_find_bucket_members(nodes), "32 * size(buckets)")
    member_keys = lookup_join(
        nodes, members.select("node"), n_members, ["node"]
    ).select("key", "node")
    texts = lookup_join(
        keyed_docs, member_keys, n_members, ["key"], dim=_HASHES_PER_SKETCH
    ).select("node", "text")
    texts, _ = stored(
        texts.dropDuplicates(["node"]), f"octet_length(text) + {_NODE_BYTES}"
    )

    components = ConnectedComponents()
    components.hook(_link_to_bucket_centers(members, texts, similarity))
    if (
        remaining_links := _find_remaining_links(
            components.with_root(members, "node", "root"), texts, similarity
        )
    ) is not None:
        components.link(remaining_links)

    node_roots = components.with_root(nodes.drop("sketches"), "node", "root")
    representatives = node_roots.groupBy("root").agg(
        F.min("key").alias("leader"), F.sum("n_rows").alias("size")
    )
    representatives, n_clusters = stored(
        representatives.filter("size > 1").drop("size")
    )
    assignments = lookup_join(
        node_roots, representatives, n_clusters, ["root"], dim=_HASHES_PER_SKETCH
    ).select("digest", "leader")
    keys = doc_sketches.select("key", "key.digest")
    labeled_keys = lookup_join(
        keys, *stored(assignments), ["digest"], "left", dim=2 * _HASHES_PER_SKETCH
    )
    representative = F.coalesce("leader", "key")
    return labeled_keys.select(
        "key",
        representative["doc_id"].alias("class_id"),
        (representative == F.col("key")).alias("kept"),
    )


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    shingles, offsets = shingle_sequences(texts, similarity.shingle_words)
    sketches = order_minhash_sketches(
        shingles, offsets, similarity.n_sketches, similarity.picks
    )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * similarity.n_sketches, sketches.ravel()
    )


def _join_bucket_stats(entries: DataFrame, bucket_stats: DataFrame) -> DataFrame:
    """Join per-bucket statistics, which are too large to broadcast. Skewed buckets are salted."""
    return salted_join(entries, stored(bucket_stats)[0], ["bucket"])


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a sketch, with the shared ``buckets`` and their total size as ``centrality``."""
    entries = nodes.select("node", F.explode("sketches").alias("bucket"))
    entries = _join_bucket_stats(
        entries, entries.groupBy("bucket").count().filter("count > 1")
    )
    return entries.groupBy("node").agg(
        F.sum("count").alias("centrality"), F.collect_list("bucket").alias("buckets")
    )


def _link_to_bucket_centers(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Link each node to at most one more central node, so that the links form a forest."""
    entries = members.select("node", "centrality", F.explode("buckets").alias("bucket"))
    centers = entries.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("centre")
    )
    pairs = (
        _join_bucket_stats(entries, centers)
        .groupBy("node")
        .agg(F.max("centre")["node"].alias("other"))
    )
    pairs = salted_join(
        stored(pairs.filter("node != other"))[0],
        texts.toDF("other", "other_text"),
        ["other"],
    )
    pairs = pairs.repartition(parallelism(pairs), "node").join(texts, "node")
    return pairs.mapInArrow(
        partial(_verify_candidate_pairs, similarity=similarity),
        "node bigint, other bigint",
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = byte_view(batch["text"])[1] + byte_view(batch["other_text"])[1]
        for start, stop in iter_batch_ranges(sizes, SLICE_BYTES):
            pairs, n_pairs = batch[start:stop], stop - start
            verifier = _PairVerifier(
                pa.concat_arrays([pairs["text"], pairs["other_text"]]), similarity
            )
            is_match = [
                any(
                    verifier.links(row, other)
                    for other in verifier.in_reach(row, np.array([row + n_pairs]))
                )
                for row in range(n_pairs)
            ]
            yield pairs.select(["node", "other"]).filter(is_match)


def _find_unresolved_members(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of buckets that contain multiple clusters, and the row count.

    A bucket's ``host`` is the cluster of its most central node. Buckets with the same host are
    processed together, so each node has one row per host rather than per bucket.
    """
    entries = members.select(
        "node", "root", "centrality", F.explode("buckets").alias("bucket")
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.max(F.struct("centrality", "root"))["root"].alias("host"),
        (F.min("root") != F.max("root")).alias("open"),
    )
    entries = _join_bucket_stats(entries, bucket_stats.filter("open"))
    unresolved = entries.groupBy("node", "root", "centrality", "host").agg(
        F.collect_list("bucket").alias("buckets")
    )
    return stored(unresolved, "32 * size(buckets)")


def _find_isolated_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return nodes that share too few shingles with all other ``texts`` combined to meet the threshold."""

    def hash_shingles(batch: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sequences(batch, similarity.shingle_words)
        return pa.ListArray.from_arrays(
            offsets, hash_shingle_occurrences(shingles, offsets).view(np.int64)
        )

    shingle_arrays = texts.select(
        "node",
        text_udf(partial(map, hash_shingles), "array<bigint>")("text").alias(
            "shingles"
        ),
    )
    shingles = shingle_arrays.select(
        "node", F.size("shingles").alias("size"), "shingles"
    )
    # The arrays are never empty. A plain explode would add a non-empty filter that evaluates the UDF twice.
    by_shingle = shingles.select(
        "node", "size", F.explode_outer("shingles").alias("shingle")
    ).groupBy("shingle")
    shingle_stats = by_shingle.agg(
        F.count("*").alias("n"),
        F.min("node").alias("node"),
        F.min("size").alias("size"),
    )
    unique_counts = shingle_stats.filter("n = 1").groupBy("node", "size").count()
    return unique_counts.filter(
        F.col("count") > F.col("size") * (1 - similarity.threshold) + 1e-9
    ).select("node")


def _find_remaining_links(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame | None:
    """Return links between the roots of clusters to merge, or ``None`` if all buckets are resolved."""
    unresolved, n_unresolved = _find_unresolved_members(members)
    if not n_unresolved:
        return None
    unresolved_texts = lookup_join(
        texts, unresolved.select("node"), n_unresolved, ["node"], "left_semi"
    )
    isolated, n_isolated = stored(_find_isolated_nodes(unresolved_texts, similarity))
    unresolved, n_unresolved = _find_unresolved_members(
        lookup_join(unresolved, isolated, n_isolated, ["node"], "left_anti")
    )
    if not n_unresolved:
        return None

    unresolved = lookup_join(
        texts,
        unresolved.drop("centrality"),
        n_unresolved,
        ["node"],
        dim=similarity.n_sketches,
    )
    # Assign every node to one column of its host's grid. Nodes outside the host cluster also get one row.
    grid_members = lookup_join(
        unresolved, *stored(_plan_tile_grids(unresolved, n_unresolved)), ["host"]
    ).withColumns(
        {
            "own_row": F.expr("if(root != host, pmod(xxhash64(node, 0), height), -1)"),
            "own_column": F.expr("pmod(xxhash64(node, 1), width)"),
        }
    )
    column_tiles_expr = (
        "transform(sequence(0, height - 1), row -> row * width + own_column)"
    )
    row_tiles_expr = "if(own_row < 0, array(), sequence(own_row * width, own_row * width + width - 1))"
    tiles = grid_members.withColumn(
        "tile", F.explode(F.expr(f"array_union({column_tiles_expr}, {row_tiles_expr})"))
    )
    role_exprs = (
        "tile div width = own_row AS asks",
        "tile % width = own_column AS answers",
    )
    tiles = tiles.selectExpr(
        "host", "tile", "node", "root", "buckets", "text", *role_exprs
    )
    find_links = partial(_find_tile_links, similarity=similarity)
    return apply_per_group(
        tiles, ["host", "tile"], find_links, "node bigint, other bigint"
    )


def _plan_tile_grids(unresolved: DataFrame, n_unresolved: int) -> DataFrame:
    """Choose each host's grid ``height`` and ``width`` to bound tile size and use its share of the tasks."""
    size_expr = f"double(octet_length(text) + {_NODE_BYTES}) / {TILE_BYTES}"
    sizes = unresolved.groupBy("host").agg(
        F.expr(f"sum({size_expr}) FILTER (WHERE root != host) AS guests"),
        F.expr(f"sum({size_expr}) AS everyone"),
        F.expr(f"count(*) * {parallelism(unresolved)} / {n_unresolved} AS tasks"),
    )
    width_expr = (
        "ceil(greatest(everyone, least(tasks, sqrt(tasks * everyone / guests))))"
    )
    return sizes.selectExpr(
        "host",
        f"ceil(greatest(guests, tasks / {width_expr})) AS height",
        f"{width_expr} AS width",
    )


def _find_tile_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    verifier = _PairVerifier(tile["text"], similarity)
    links = []
    nodes, roots, is_query, is_target = (
        np.array(tile[name]) for name in ("node", "root", "asks", "answers")
    )
    is_outside_host = roots != tile["host"][0].as_py()
    buckets = tile["buckets"].combine_chunks()
    keys = buckets.flatten().to_numpy()
    offsets = lengths_to_offsets(buckets.value_lengths().to_numpy())
    for row in np.flatnonzero(is_query):
        shares_bucket = (
            segment_sum(np.isin(keys, keys[offsets[row] : offsets[row + 1]]), offsets)
            > 0
        )
        # Pairs of nodes outside the host cluster appear in both orders, so only compare one of them.
        candidates = np.flatnonzero(
            shares_bucket
            & is_target
            & (roots != roots[row])
            & (~is_outside_host | (nodes > nodes[row]))
        )
        for other in verifier.in_reach(row, candidates):
            if roots[other] != roots[row] and verifier.links(row, other):
                links.append((roots[row], roots[other]))
                roots = np.where(roots == roots[row], roots[other], roots)
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["node", "other"])


class _PairVerifier:
    """Verifies candidate pairs within a bounded batch of texts."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, similarity: SimilarityConfig):
        self.shingles, self.offsets = shingle_sequences(texts, similarity.shingle_words)
        self.codes, first_indices = factorize(
            hash_shingle_occurrences(self.shingles, self.offsets)
        )
        self.lengths = np.diff(self.offsets)
        self.marks = np.zeros(len(first_indices), bool)
        self.threshold = similarity.threshold

    def _range(self, row: int) -> slice:
        return slice(self.offsets[row], self.offsets[row + 1])

    def in_reach(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that share enough shingles with ``row``, most likely matches first.

        Each shingle of the longer text that is missing from the other costs an edit, so this filter
        has no false negatives.
        """
        lengths = self.lengths[candidates]
        self.marks[self.codes[self._range(row)]] = True
        n_shared = segment_sum(
            self.marks[self.codes[expand_ranges(self.offsets[candidates], lengths)]],
            lengths_to_offsets(lengths),
        )
        self.marks[self.codes[self._range(row)]] = False
        max_lengths = np.maximum(lengths, self.lengths[row])
        slack = max_allowed_edits(max_lengths, self.threshold) - (
            max_lengths - n_shared
        )
        return candidates[np.argsort(-slack)[: np.count_nonzero(slack >= 0)]]

    def links(self, row: int, other: int) -> bool:
        return is_similar(
            self.shingles[self._range(row)],
            self.shingles[self._range(other)],
            self.threshold,
        )
