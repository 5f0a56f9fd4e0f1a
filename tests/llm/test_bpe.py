"""Test byte-pair encoding against the tokenizers package. The edge-case texts are synthetic."""

import json
import os
import re
from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skygap.llm import queries
from skygap.llm.bpe import Vocabulary, decode_tokens, encode_texts
from skygap.llm.bpe.codec import Decoder, Encoder
from skygap.llm.bpe.merging import MergeTable
from skygap.llm.bpe.words import SIMPLE_CHAR_PATTERN
from tests.builders import frame, values
from tests.llm.corpus import documents, prose, with_conflicting_columns

TEXT_FRAGMENTS = [
    "a",
    "aa",
    "the",
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    "İ",
    "ΟΔΟΣ",
    "ß",
    "12",
    "漢",
    "😀",
    "!",
    "<|endoftext|>",
    "<|",
]
TEXT_FRAGMENTS += [
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    *map(chr, (0, 0x1C, 0x85, 0xA0, 0x301, 0x338, 0x1680, 0x2003, 0x3000)),
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


def get_tokenizer_path(filename):
    return str(Path(os.environ["TOKENIZER_DIR"]) / filename)


@pytest.fixture(scope="module", params=[queries.VOCABULARY_FILE, "byte_bpe_50k.json"])
def codecs(request):
    vocabulary = Vocabulary.load(get_tokenizer_path(request.param))
    return (
        Encoder(vocabulary),
        Decoder(vocabulary),
        Tokenizer.from_file(get_tokenizer_path(request.param)),
    )


def assert_tokenizers_match(codecs, texts):
    encoder, decoder, reference = codecs
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = encoder(pa.array(texts))
    assert (ids.to_pylist(), counts.to_pylist()) == (expected, list(map(len, expected)))
    assert decoder(ids)[0].to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
def test_matches_reference_on_arbitrary_text(codecs, texts):
    assert_tokenizers_match(codecs, texts)


def test_matches_reference_on_all_simple_characters(codecs):
    simple_chars = re.findall(SIMPLE_CHAR_PATTERN, "".join(map(chr, range(0xD800))))
    assert_tokenizers_match(
        codecs,
        [
            "".join(f"a{c}{c}!{c}1 " for c in simple_chars[offset::100])
            for offset in range(100)
        ],
    )


def test_long_words_and_overlapping_pairs(codecs):
    assert_tokenizers_match(
        codecs,
        [
            "a" * 100_001,
            "ab" * 5000,
            "!" * 777,
            prose(Random(1), 2000).replace(" ", ""),
        ],
    )


def test_applies_higher_priority_merge_as_soon_as_available():
    # With (aa, a) ranked ahead of (a, a), "aaaa" becomes aaa + a rather than aa + aa.
    tokens, offsets = MergeTable(np.array([[1, 0, 2], [0, 0, 1]])).apply(
        np.zeros(5, int), np.array([4, 0, 1])
    )
    assert (tokens.tolist(), offsets.tolist()) == ([2, 0, 0], [0, 2, 2, 3])


def test_round_trips_edge_case_rows(spark):
    vocabulary = Vocabulary.load(get_tokenizer_path("byte_bpe_50k.json"))
    rows = [
        (1, None),
        (2, ""),
        (None, " Ünï 漢\n"),
        (3, "twice"),
        (3, "twice"),
        (4, "a long text. " * 200_000),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "token_ids", "Decoded")
    decoded_df = decode_tokens(encode_texts(docs_df, vocabulary), vocabulary)
    assert values(decoded_df, "doc_id", "decoded", "n_tokens > 0") == [
        (doc_id, text or "", bool(text)) for doc_id, text in rows
    ]
    assert (
        decode_tokens(
            encode_texts(documents(spark, []), vocabulary), vocabulary
        ).count()
        == 0
    )
    invalid_ids_df = frame(
        spark, "token_ids array<int>", [(None,), ([64, None, -5, 10**8, 65],), ([187],)]
    )
    assert values(decode_tokens(invalid_ids_df, vocabulary), "decoded") == [
        "",
        "ab",
        "\N{REPLACEMENT CHARACTER}",
    ]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path(queries.VOCABULARY_FILE)).read_text(encoding="utf-8")
    )
    config["model"]["byte_fallback"] = True
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte_fallback"):
        Vocabulary.load(tmp_path / "tokenizer.json")


def test_token_digests_query_matches_reference(spark, small_dir):
    reference = Tokenizer.from_file(get_tokenizer_path(queries.VOCABULARY_FILE))
    expected = []
    for doc_id, text in values(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    ):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in digest_inputs),
            )
        )
    assert sorted(values(queries.token_digests(spark, small_dir))) == sorted(expected)
