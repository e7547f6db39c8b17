"""Product popularity over transaction streams.

A product-customer pair must never be counted twice, no matter how late a duplicate arrives. The all-time
streams therefore keep every pair in Spark's state store, keyed by (product, customer), with no watermark.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.arguments import require_integer
from footfall.functions.arrays import rebatch
from footfall.jobs.incremental import merge_pairs
from footfall.operators import popularity
from footfall.operators.trends import with_sale_time
from footfall.plans.scratch import materialize_with_metrics
from footfall.sources.quarantine import select_valid_rows, select_rejected_lines
from footfall.sources.store import Commit
from footfall.sources.transactions import parse_transactions
from footfall.streaming.runner import (
    start_append_stream,
    start_commit_stream,
    union_with_stored,
)

# Number of rows each task deduplicates at a time before the shuffle.
_LOCAL_DEDUP_ROWS = 100_000


def _deduplicate_pairs(
    transactions: DataFrame,
    country: str = popularity.ALL_COUNTRIES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct product-customer pairs in a stream.

    Streaming deduplication shuffles every row, so a map-side pass runs first to reduce skew.
    Otherwise a hot key making up a third of the stream would send all of its rows to one task.
    """
    pairs = popularity.product_customers(transactions, country, by)

    def deduplicate_locally(batches):
        for chunk in rebatch(batches, _LOCAL_DEDUP_ROWS):
            yield from chunk.group_by(chunk.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return pairs.mapInArrow(deduplicate_locally, pairs.schema).dropDuplicates()


def track_distinct_pairs(
    transactions: DataFrame,
    root: str,
    country: str = popularity.ALL_COUNTRIES,
    every: str | None = None,
) -> StreamingQuery:
    """Append each product-customer pair to ``root/pairs`` on its first occurrence in the stream."""
    return start_append_stream(
        _deduplicate_pairs(transactions, country), root, "pairs", every
    )


def track_popularity(
    lines: DataFrame, root: str, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain the ``popularity`` table from raw lines, writing malformed lines to ``root/quarantine``."""

    def upsert_popularity(updated_counts: DataFrame, commit: Commit) -> None:
        commit.upsert("popularity", updated_counts, key=["product_id"])

    validated = parse_transactions(lines)
    counts = popularity.count_customers(
        _deduplicate_pairs(select_valid_rows(validated))
    )
    return [
        start_commit_stream(
            counts, root, upsert_popularity, every, output_mode="update"
        ),
        start_append_stream(
            select_rejected_lines(validated), root, "quarantine", every
        ),
    ]


def track_top_products(
    transactions: DataFrame, n: int, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each country's ``n`` most popular products in the ``top_products`` table.

    Popularity never decreases, so only the previous top ``n`` and the updated products need to be ranked.
    """
    require_integer("n", n, 1)

    def update_top_products(updated_counts: DataFrame, commit: Commit) -> None:
        candidates = (
            union_with_stored(updated_counts, commit, "top_products")
            .groupBy("country", "product_id")
            .agg(F.expr("max(popularity) AS popularity"))
        )
        commit.replace(
            "top_products",
            popularity.most_popular_per_group(candidates, ["country"], n),
        )

    counts = popularity.count_customers(
        _deduplicate_pairs(transactions, by=["country"]), ["country"]
    )
    return start_commit_stream(
        counts, root, update_top_products, every, output_mode="update"
    )


def track_daily_popularity(
    transactions: DataFrame, max_delay_hours: int, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``popularity`` table per ``sale_day``, writing late and undated purchases to ``set_aside``.

    Lateness is based on each purchase's ``loaded_at`` rather than a watermark, so the result does not
    depend on micro-batch boundaries. Each batch reads only the stored pairs within its own date range.
    """
    require_integer("max_delay_hours", max_delay_hours, 0)

    def update_daily_popularity(batch: DataFrame, commit: Commit) -> None:
        commit.append(
            "set_aside", batch.filter("reason IS NOT NULL").drop("sold_at", "sale_day")
        )
        pairs, date_range = materialize_with_metrics(
            popularity.distinct_pairs(select_valid_rows(batch), by=["sale_day"]),
            "string(min(sale_day))",
            "string(max(sale_day))",
        )
        merge_pairs(
            commit, pairs, ["sale_day"], scope=F.col("sale_day").between(*date_range)
        )

    validated = with_sale_time(popularity.filter_purchases(transactions)).selectExpr(
        "*",
        "date(sold_at) AS sale_day",
        f"""CASE WHEN sold_at IS NULL THEN 'undated'
                 WHEN loaded_at > sold_at + INTERVAL {max_delay_hours} HOURS THEN 'late' END AS reason""",
    )
    return start_commit_stream(validated, root, update_daily_popularity, every)
