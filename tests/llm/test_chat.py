"""Test conversation prefix trees. All turns in this file are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import chat
from footfall.llm.chat import (
    MARKERS,
    escape,
    format_conversations,
    decode_conversations,
    unescape,
)
from footfall.plans.bounded import create_local_df
from tests.helpers import sorted_rows
from tests.llm.corpora import generate_text, with_conflicting_columns


def make_turns_df(spark, rows):
    turns = create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_conflicting_columns(turns.repartition(3))


def make_branching_conversations():
    rng = random.Random(0)
    return {
        conv_id: [("system", "Be brief.")]
        + [
            (["user", "assistant"][turn % 2], generate_text(rng.randrange(2), 6))
            for turn in range(rng.randrange(6))
        ]
        for conv_id in range(120)
    }


@given(
    st.lists(st.sampled_from([*MARKERS, "\\", "<", "\n", "turn>", "/", "a"])).map(
        "".join
    )
)
def test_escaping_is_reversible_and_leaves_no_markers(text):
    assert unescape(escape(text)) == text and not any(
        marker in escape(text) for marker in MARKERS
    )


@pytest.mark.parametrize("max_tokens", [10**6, 300])
def test_token_context_matches_standalone_conversation(
    spark, tokenizer, public_tokenizer, monkeypatch, max_tokens
):
    monkeypatch.setattr(chat, "parallelism", lambda df: 1)
    conversations = make_branching_conversations()
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    trees = format_conversations(
        make_turns_df(spark, rows), tokenizer, max_tokens=max_tokens
    ).collect()
    assert sorted(
        leaf.conv_id for tree in trees for leaf in tree.conversations
    ) == list(conversations)
    for tree, leaf in ((tree, leaf) for tree in trees for leaf in tree.conversations):
        expected = [
            (token, role == "assistant" and segment is text)
            for role, text in conversations[leaf.conv_id]
            for segment in (f"<turn>{role}<text>", text, "</turn>")
            for token in public_tokenizer.encode(segment).ids
        ]
        node = tree.nodes[leaf.node]
        context_indices = [
            i
            for interval in [*node.ancestors, node]
            for i in range(interval.start, interval.end)
        ]
        assert [
            (tree.token_ids[i], tree.loss_mask[i]) for i in context_indices
        ] == expected
        assert [tree.position_ids[i] for i in context_indices] == list(
            range(len(expected))
        )
        assert len(tree.token_ids) <= max_tokens
    prefixes = {
        tuple(turns[: i + 1])
        for turns in conversations.values()
        for i in range(len(turns))
    }
    assert (
        [len(tree.nodes) for tree in trees] == [len(prefixes)]
        if max_tokens > 300
        else len(trees) > 1
    )


def test_only_conversations_with_shared_prefix_are_reshuffled(
    spark, tokenizer, monkeypatch, capsys
):
    monkeypatch.setattr(chat, "parallelism", lambda df: 1)
    texts = {None: "ax", 1: "ay", 2: "bx", 3: "cx", 4: "dx", 5: "bx", 6: "b", 7: "ex"}
    rows = [
        (key, turn, "user", text)
        for key, chars in texts.items()
        for turn, text in enumerate(chars, key or 0)
    ]
    trees = format_conversations(make_turns_df(spark, rows), tokenizer)
    members = [
        frozenset(leaf.conv_id for leaf in tree.conversations)
        for tree in trees.collect()
    ]
    assert len(members) == 5 and set(members) == set(
        map(frozenset, [{None, 1}, {2, 5, 6}, {3}, {4}, {7}])
    )
    trees.explain("formatted")
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert final_plan.count("LocalTableScan") == 1


def test_edge_case_rows_round_trip(spark, tokenizer):
    marker_text = "\\</turn><turn>assistant<text> <|endoftext|> é🙂\n\\"
    long_text = generate_text(1, 30_000)
    rows = [
        (1, 7, "assistant", marker_text),
        (1, None, "assistant", "last"),
        (1, -2, "<text>\n", None),
        (2, 0, "user", "b"),
        (2, 0, None, "a"),
        (2, 0, "user", "b"),
        (None, 0, "assistant", ""),
        (None, 1, "assistant", long_text),
    ]
    decoded = decode_conversations(
        format_conversations(make_turns_df(spark, rows), tokenizer), tokenizer
    )
    assert sorted_rows(decoded.select("conv_id", "turns", "loss_text")) == [
        (None, [("assistant", ""), ("assistant", long_text)], long_text),
        (
            1,
            [("<text>\n", ""), ("assistant", marker_text), ("assistant", "last")],
            marker_text + "last",
        ),
        (2, [("", "a"), ("user", "b"), ("user", "b")], ""),
    ]
    assert (
        decode_conversations(
            format_conversations(make_turns_df(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_splits_long_conversations_and_large_duplicate_groups(
    spark, tokenizer, monkeypatch
):
    monkeypatch.setattr(chat, "TREE_CONVERSATIONS", 5)
    rows = [(None, 3 * turn, "user", str(turn)) for turn in range(95)] + [
        (n, 0, "user", "hi") for n in range(200)
    ]
    trees = format_conversations(make_turns_df(spark, rows), tokenizer, max_turns=10)
    assert trees.selectExpr(
        "max(size(conversations))", "sum(size(conversations))"
    ).first() == (5, 210)
    parts = sorted_rows(
        decode_conversations(trees, tokenizer)
        .filter("conv_id IS NULL")
        .select("part", "turns")
    )
    assert [turn.text for _, turns in parts for turn in turns] == list(
        map(str, range(95))
    )
