"""Encode a text column to token ids and decode it back. Neither operation requires a shuffle."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skygap.llm.bpe.vocabulary import Vocabulary
from skygap.llm.bpe.words import (
    SPECIAL_TOKEN_MARKER,
    PreTokenizer,
    get_bytes_and_offsets,
    split_into_chunks,
)
from skygap.llm.support.arrays import list_array, lengths_to_offsets
from skygap.llm.support.frames import (
    Kernel,
    broadcast,
    text_or_empty,
    with_kernel_columns,
)
from skygap.llm.support.texts import decode_texts, slice_by_bytes

# Larger slices benefit more from deduplication, but a task needs about 20x the slice size in memory.
_SLICE_BYTES = 3 * 1024**2
_MERGE_BYTES = 512 * 1024
_TOKEN_FIELDS = "token_ids array<int>, n_tokens long"


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` and add the ``token_ids`` and ``n_tokens`` columns. Returns one row per input row.

    No extra tokens are inserted, and no truncation or padding is applied. Null or empty text yields no tokens.
    """
    vocab_bc = broadcast(docs.sparkSession, vocabulary)
    return with_kernel_columns(
        docs,
        text_or_empty(),
        _TOKEN_FIELDS,
        lambda: Encoder(vocab_bc.value),
        _SLICE_BYTES,
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` column. Returns one row per input row.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    vocab_bc = broadcast(df.sparkSession, vocabulary)
    return with_kernel_columns(
        df, col("token_ids"), "decoded string", lambda: Decoder(vocab_bc.value)
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens``, using one Python worker per task instead of two."""
    vocab_bc = broadcast(docs.sparkSession, vocabulary)

    def create_kernel() -> Kernel:
        encode = Encoder(vocab_bc.value)
        decode = Decoder(vocab_bc.value)

        def round_trip(texts: pa.Array) -> list[pa.Array]:
            ids, counts = encode(texts)
            return [
                ids,
                counts,
                pa.concat_arrays(
                    [decode(ids[batch])[0] for batch in slice_by_bytes(ids)]
                ),
            ]

        return round_trip

    return with_kernel_columns(
        docs,
        text_or_empty(),
        f"{_TOKEN_FIELDS}, decoded string",
        create_kernel,
        _SLICE_BYTES,
    )


class Encoder:
    """Encodes batches of texts. Per batch, each distinct chunk is pre-tokenized once and each distinct word merged once."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._cutter = PreTokenizer(vocabulary)
        self._special_words = pa.array(
            [SPECIAL_TOKEN_MARKER + token.encode() for token in vocabulary.special],
            pa.binary(),
        )
        self._special_ids = np.array(list(vocabulary.special.values()), np.int32)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        ids = _encode_parts(split_into_chunks(texts), self._chunk_ids, _SLICE_BYTES)
        return [ids, ids.value_lengths().cast(pa.int64())]

    def _chunk_ids(self, chunks: pa.Array) -> pa.ListArray:
        return _encode_parts(self._cutter(chunks), self._word_ids, _MERGE_BYTES)

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(words)
        byte_ids, word_end_ids = self._vocabulary.symbols
        symbols = byte_ids[data]
        symbols[offsets[1:] - 1] = word_end_ids[data[offsets[1:] - 1]]
        special_idx = pc.index_in(words, self._special_words).fill_null(-1).to_numpy()
        symbols[np.repeat(special_idx >= 0, np.diff(offsets))] = -1
        symbols[offsets[:-1][special_idx >= 0]] = self._special_ids[
            special_idx[special_idx >= 0]
        ]
        is_known = symbols >= 0
        return list_array(
            *self._vocabulary.merges.apply(
                symbols[is_known], np.diff(lengths_to_offsets(is_known)[offsets])
            )
        )


class Decoder:
    """Decodes batches of token id lists."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._spellings = pa.array([*vocabulary.spellings, None], pa.binary())
        self._known = self._spellings.is_valid().to_numpy(zero_copy_only=False)
        self._separator = pa.scalar(vocabulary.separator)

    def __call__(self, id_lists: pa.Array) -> list[pa.Array]:
        ids = id_lists.flatten().fill_null(-1).to_numpy().clip(-1, len(self._known) - 1)
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        is_known = self._known[ids]
        token_bytes = list_array(
            self._spellings.take(ids[is_known]), lengths_to_offsets(is_known)[offsets]
        )
        return [
            pa.array(
                decode_texts(pc.binary_join(token_bytes, self._separator)), pa.string()
            )
        ]


def _encode_parts(
    rows: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray], batch_bytes: int
) -> pa.ListArray:
    """Return the concatenated token ids of each row's parts. Parts are deduplicated, then encoded in batches."""
    parts = rows.flatten().dictionary_encode()
    id_batches = [
        encode(parts.dictionary[batch])
        for batch in slice_by_bytes(parts.dictionary, batch_bytes)
    ]
    ids = (
        pa.chunked_array(id_batches, pa.list_(pa.int32()))
        .combine_chunks()
        .take(parts.indices)
    )
    part_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
    return list_array(
        ids.values, part_offsets[lengths_to_offsets(rows.value_lengths().to_numpy())]
    )
