"""Byte-level BPE encoding and decoding of DataFrame text columns using a tokenization automaton.

The automaton is compiled once and broadcast; its size depends only on the vocabulary. No shuffle is
required, and each distinct word is tokenized only once per slice of texts.
"""

import json
import pickle
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.automaton import Automaton, compile_merges
from footfall.llm.columns import column, text_udf, text_or_empty, with_struct_fields
from footfall.llm.presplit import split_words
from footfall.llm.texts import (
    SLICE_BYTES,
    iter_batch_ranges,
    binary_array,
    byte_view,
    lengths_to_offsets,
)

# Bytes that map to their own code point in tokenizer files. The rest map to U+0100 onward, in ascending order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Compile and broadcast a byte-level BPE tokenizer from a JSON file in the ``tokenizers`` format.

    The file is read only on the driver. Unsupported settings that would affect the output, such as a
    normalizer, raise ``ValueError``. Truncation, padding and post-processing are not applied.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    is_unsupported = (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        or any(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if is_unsupported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }
    vocab = model["vocab"]
    special_tokens = {token["content"].encode(): token["id"] for token in added_tokens}
    labels = [b""] * (max([*vocab.values(), *special_tokens.values()]) + 1)
    for token_text, token_id in vocab.items():
        if token_text.encode() not in special_tokens:
            labels[token_id] = bytes(map(char_to_byte.__getitem__, token_text))
    for label, token_id in special_tokens.items():
        labels[token_id] = label
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        (vocab[left], vocab[right], vocab[left + right]) for left, right in merge_pairs
    ]
    automaton = compile_merges(labels, [vocab[char] for char in char_to_byte], merges)
    # Every executor stores the broadcast on disk. States share most of their gaps, so the deltas compress well.
    delta_encoded = automaton._replace(
        gaps=np.ediff1d(automaton.gaps, to_begin=automaton.gaps[:1])
    )
    payload = pickle.dumps(
        (
            tuple(delta_encoded),
            pa.array([*labels, b""], pa.large_binary()),
            special_tokens,
        )
    )
    return spark.sparkContext.broadcast(
        (pa.Codec("zstd").compress(payload, asbytes=True), len(payload))
    )


class BpeCodec:
    """Encodes and decodes size-limited batches within a Spark task.

    If ``match_special`` is set, special token strings in the input are encoded as their special token ids.
    """

    def __init__(self, tokenizer: Broadcast, match_special: bool = True):
        tables, self._labels, special_tokens = pickle.loads(
            pa.Codec("zstd").decompress(*tokenizer.value, asbytes=True)
        )
        delta_encoded = Automaton(*tables)
        self._reserved = special_tokens if match_special else {}
        self._automaton = delta_encoded._replace(
            gaps=np.cumsum(delta_encoded.gaps, dtype=delta_encoded.gaps.dtype)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Texts must be non-null."""
        words, text_offsets = split_words(texts, self._reserved)
        # Prepend the special tokens so that they get the lowest dictionary indices.
        words = pa.concat_arrays(
            [pa.array(list(self._reserved), words.type), words]
        ).dictionary_encode()
        n_reserved = len(self._reserved)
        token_ids, token_offsets = self._automaton.walk(
            *byte_view(words.dictionary[n_reserved:])
        )
        token_ids = np.concatenate(
            [np.array(list(self._reserved.values()), np.int32), token_ids]
        )
        encoded_words = binary_array(
            token_ids,
            4 * np.concatenate([np.arange(n_reserved), n_reserved + token_offsets]),
        )
        data, word_offsets = byte_view(encoded_words.take(words.indices[n_reserved:]))
        return pa.ListArray.from_arrays(
            (word_offsets[text_offsets] // 4).astype(np.int32), data.view(np.int32)
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence in ``ids``, delimited by ``offsets``, into text.

        Unknown ids are skipped, and invalid UTF-8 is decoded as replacement characters.
        """
        unknown_id = len(self._labels) - 1
        data, token_offsets = byte_view(
            self._labels.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        decoded_bytes = binary_array(data, token_offsets[offsets])
        try:
            return decoded_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in decoded_bytes.to_pylist()],
                pa.string(),
            )


def encode_texts(
    docs: DataFrame,
    tokenizer: Broadcast,
    *,
    text_column: str = "text",
    match_special: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column matching the ``tokenizers`` library's output, with no extra tokens inserted.

    If ``round_trip`` is set, the ids are also decoded into a ``decoded`` column in the same pass. If
    ``match_special`` is false, special token strings are encoded as ordinary text.

    Null text is treated as empty and produces no tokens. Text is never truncated. Rows are encoded
    independently, so duplicates are preserved and empty input gives empty output. Other columns pass
    through unchanged, including nulls, but the new columns overwrite existing ones with the same name.
    """

    def encode(text_slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BpeCodec(tokenizer, match_special)
        for ids in map(codec.encode, text_slices):
            fields = {"token_ids": ids}
            if round_trip:
                fields["decoded"] = codec.decode(
                    ids.values.to_numpy(), ids.offsets.to_numpy()
                )
            yield pa.StructArray.from_arrays(fields.values(), list(fields))

    schema = (
        "token_ids array<int>, decoded string" if round_trip else "token_ids array<int>"
    )
    return with_struct_fields(
        docs, text_udf(encode, schema)(text_or_empty(text_column))
    )


def decode_tokens(
    df: DataFrame, tokenizer: Broadcast, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids, including special tokens, into a ``decoded`` column.

    Null arrays are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is decoded as
    replacement characters. An existing ``decoded`` column is overwritten.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BpeCodec(tokenizer)
        for id_lists in batches:
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
            for start, stop in iter_batch_ranges(offsets, SLICE_BYTES):
                texts = codec.decode(
                    ids[offsets[start] : offsets[stop]],
                    offsets[start : stop + 1] - offsets[start],
                )
                yield pa.StructArray.from_arrays([texts], ["decoded"])

    return with_struct_fields(
        df, F.arrow_udf(decode, "decoded string")(column(ids_column))
    )
