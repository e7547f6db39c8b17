"""Test separator-based token counting against files with known document lengths."""

import numpy as np
import pytest

from footfall.llm.token_counts import count_tokens, list_token_files
from footfall.plans.bounded import create_local_df
from tests.helpers import sorted_rows
from tests.llm.corpora import with_conflicting_columns

FILES_SCHEMA = "path string, length bigint"


@pytest.mark.parametrize(
    ("token_bytes", "block_tokens"), [(2, 1), (2, 7), (4, 64), (2, 10**6)]
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, token_bytes, block_tokens
):
    rng, expected = np.random.default_rng(0), []
    for name in ("a.bin", "with space 100%.bin"):
        lengths = rng.choice([0, 0, 1, 6, 7, 150], 25)
        # Adjacent ids can form the separator's two bytes across a token boundary, which must not count as a match.
        tokens = np.concatenate(
            [[*rng.choice([0x0100, 0x0001, 5], length), 0x0101] for length in lengths]
        )
        tokens.astype(f"<u{token_bytes}").tofile(tmp_path / name)
        starts = np.cumsum(lengths + 1) - lengths - 1
        expected += [
            (f"file:{tmp_path}/{name}", *fields, True)
            for fields in zip(range(25), starts, lengths)
        ]
    counts = count_tokens(
        list_token_files(spark, str(tmp_path)), 0x0101, token_bytes, block_tokens
    )
    assert sorted_rows(counts) == sorted_rows(expected)


def test_handles_edge_case_files(spark, tmp_path):
    # These files are intentionally truncated.
    contents = {
        "empty": b"",
        "open": b"\1\0\0\0\2\0\3\0\4\0",
        "torn": b"\1\0\0\0\7",
        "stub": b"\7",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    file_rows = [
        (str(tmp_path / name), len(content)) for name, content in contents.items()
    ]
    file_rows += [*file_rows, (None, 4), ("gone", None)]
    counts = count_tokens(
        with_conflicting_columns(create_local_df(spark, file_rows, FILES_SCHEMA)),
        0,
        block_tokens=2,
    )
    assert [
        (path.rpartition("/")[2], *rest) for path, *rest in sorted_rows(counts)
    ] == [
        ("open", 0, 0, 1, True),
        ("open", 1, 2, 3, False),
        ("stub", 0, 0, 0, False),
        ("torn", 0, 0, 1, True),
        ("torn", 1, 2, 0, False),
    ]
    assert count_tokens(create_local_df(spark, [], FILES_SCHEMA), 0).collect() == []
    with pytest.raises(ValueError):
        count_tokens(create_local_df(spark, [], FILES_SCHEMA), 70_000)
