"""Test the tokenization automaton against naive BPE merging and the ``tokenizers`` library."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.automaton import compile_merges
from footfall.llm.bpe import BpeCodec, decode_tokens, encode_texts, load_tokenizer
from footfall.llm.texts import byte_view
from footfall.plans.bounded import create_local_df
from tests.helpers import get_physical_plan, sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_texts,
    sha256,
    read_texts,
    make_texts_df,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003'''sStrevmld19²é日!.🙂\u0301",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|end",
    "the",
    "aaaa",
]


@given(st.data())
@settings(deadline=None, max_examples=200)
def test_automaton_matches_naive_bpe(data):
    vocab, merges = [b"a", b"b", b"c"], []
    for _ in range(data.draw(st.integers(0, 14))):
        left, right = (data.draw(st.integers(0, len(vocab) - 1)) for _ in range(2))
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    word = b"".join(data.draw(st.lists(st.sampled_from(vocab), max_size=8)))
    tokens = [byte - ord("a") for byte in word]
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    automaton = compile_merges(vocab, [0, 1, 2], merges)
    assert (
        automaton.walk(*byte_view(pa.array([word, b"", word])))[0].tolist()
        == 2 * tokens
    )


def test_arbitrary_text_matches_reference_tokenizer(tokenizer, public_tokenizer):
    codec = BpeCodec(tokenizer)

    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    @settings(deadline=None, max_examples=600)
    def check_round_trip(texts):
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == [
            public_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert (
            codec.decode(ids.values.to_numpy(), ids.offsets.to_numpy()).to_pylist()
            == texts
        )

    check_round_trip()


def test_encodes_full_vocabulary_and_very_long_words(tokenizer, public_tokenizer):
    texts = public_tokenizer.decode_batch(
        [[token] for token in range(50_257)], skip_special_tokens=False
    )
    texts += [
        "a" * 50_001,
        " " * 20_000,
        "-=" * 9_000,
        "".join(filter(str.isalpha, texts)),
    ]
    expected = [
        encoding.ids
        for encoding in public_tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert BpeCodec(tokenizer).encode(pa.array(texts)).to_pylist() == expected


def test_special_token_matching_can_be_disabled(tokenizer):
    assert (
        50256
        not in BpeCodec(tokenizer, match_special=False)
        .encode(pa.array(["a<|endoftext|>"]))[0]
        .as_py()
    )


def test_edge_case_rows_round_trip(spark, tokenizer, public_tokenizer):
    encoded = encode_texts(make_texts_df(spark, make_edge_case_texts()), tokenizer)
    decoded = decode_tokens(encoded, tokenizer)
    assert sorted(decoded.columns) == sorted(["doc_id", "text", *CONFLICTING_COLUMNS])
    assert sorted_rows(decoded.select("doc_id", "token_ids", "decoded")) == sorted_rows(
        (doc_id, public_tokenizer.encode(text or "").ids, text or "")
        for doc_id, text in make_edge_case_texts()
    )
    assert (
        decode_tokens(
            encode_texts(make_texts_df(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_decoding_invalid_ids_matches_reference_tokenizer(
    spark, tokenizer, public_tokenizer
):
    sequences = [[8582], [64, 8582, 25081, 222], [70_000, 64], []]
    df = create_local_df(
        spark,
        enumerate([*sequences, None, [None, -1, 64]]),
        "doc_id bigint, token_ids array<int>",
    )
    decoded = [
        text
        for _, text in sorted_rows(
            decode_tokens(df, tokenizer).select("doc_id", "decoded")
        )
    ]
    assert decoded == [
        *public_tokenizer.decode_batch(sequences, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_query_matches_reference_without_shuffle(
    spark, corpus_folder, public_tokenizer
):
    encoded = (
        (doc_id, public_tokenizer.encode(text).ids, text)
        for doc_id, text in read_texts(corpus_folder)
    )
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    result = queries.bpe_round_trip(spark, corpus_folder)
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("ArrowEvalPython") == 1
    )
    assert sorted_rows(result) == sorted_rows(expected)
