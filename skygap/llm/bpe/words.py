"""Pre-tokenize texts into the words that BPE merges operate on.

Normalization and pre-tokenization are delegated to the ``tokenizers`` package so that its Unicode tables apply.
Because this is slow, texts are first split into chunks at spaces and only distinct chunks are processed.
For tokenizers with the lowercase word config, chunks of simple characters take a NumPy fast path.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skygap.llm.bpe.vocabulary import Vocabulary, byte_alphabet
from skygap.llm.support.arrays import list_array, lengths_to_offsets
from skygap.llm.support.texts import SPACE, decode_texts, encode_texts

# Prefix that marks a word as a special token. This byte never occurs in valid UTF-8.
SPECIAL_TOKEN_MARKER = b"\xff"

# The lowercase word config that enables the fast path, as it appears in tokenizer.json.
_LOWER_CASE_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_LOWER_CASE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# ASCII except the apostrophe, plus the Latin, Greek, Cyrillic, Chinese and Korean letters that are already
# normalized and lowercase to a single character.
SIMPLE_CHAR_PATTERN = r"[\t\n\r -&(-~À-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-ҁ一-龥가-힣]"
_WHITE, _LETTER, _DIGIT, _SIGN = range(4)


def split_into_chunks(texts: pa.Array) -> pa.ListArray:
    """Split texts before each space whose preceding character is guaranteed not to be whitespace."""
    encoded = encode_texts(texts)
    data = np.frombuffer(b"".join(encoded), np.uint8)
    offsets = lengths_to_offsets(list(map(len, encoded)))
    spaces = np.flatnonzero(data[3:] == SPACE) + 3
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2, or three starting with E1, E2 or E3.
    is_unsafe = (
        (data[spaces - 1] <= SPACE)
        | (data[spaces - 2] == 0xC2)
        | np.isin(data[spaces - 3], (0xE1, 0xE2, 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~is_unsafe]] = True
    return _split_at_boundaries(data, offsets, is_boundary)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets."""
    joined = pc.binary_join(
        list_array(values.cast(pa.binary()), lengths_to_offsets([len(values)])), b""
    )[0]
    return np.frombuffer(joined.as_py(), np.uint8), lengths_to_offsets(
        pc.binary_length(values).to_numpy()
    )


class PreTokenizer:
    """Normalizes each chunk and splits it into UTF-8 encoded words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokenizer = Tokenizer.from_str(vocabulary.text_rules)
        config = json.loads(vocabulary.text_rules)
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self._to_bytes = str.maketrans(byte_alphabet())
        self._specials = sorted(vocabulary.special, key=len, reverse=True)
        self._around_specials = re.compile(
            f"({'|'.join(map(re.escape, self._specials)) or '(?!)'})"
        ).split
        steps = (config["normalizer"] or {}).get("normalizers"), config[
            "pre_tokenizer"
        ].get("pretokenizers")
        self._has_lower_case_words = steps == (
            _LOWER_CASE_NORMALISERS,
            _LOWER_CASE_PRE_TOKENIZERS,
        )

    def __call__(self, chunks: pa.Array) -> pa.ListArray:
        texts = chunks.view(pa.string())
        is_simple = (
            np.array(pc.match_substring_regex(texts, f"^{SIMPLE_CHAR_PATTERN}*$"))
            & self._has_lower_case_words
        )
        for special_token in self._specials:
            is_simple &= ~np.array(pc.match_substring(texts, special_token))
        fallback_words = pa.array(
            map(self._words, decode_texts(chunks.filter(~is_simple))),
            pa.list_(pa.binary()),
        )
        indices = (
            np.where(
                is_simple, np.cumsum(is_simple), is_simple.sum() + np.cumsum(~is_simple)
            )
            - 1
        )
        return pa.concat_arrays(
            [_split_simple_words(texts.filter(is_simple)), fallback_words]
        ).take(indices)

    def _words(self, chunk: str) -> list[bytes]:
        words = []
        for i, part in enumerate(self._around_specials(chunk)):
            if i % 2:
                words.append(SPECIAL_TOKEN_MARKER + part.encode())
            else:
                pre_tokens = (word for word, _ in self._cut(self._normalise(part)))
                words += [
                    word.translate(self._to_bytes).encode("latin-1")
                    for word in pre_tokens
                ]
        return words


def _split_simple_words(chunks: pa.Array) -> pa.ListArray:
    """Lowercase chunks and split them into runs of letters, single digits and runs of punctuation."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(chunks))
    class_by_byte = np.full(256, _SIGN, np.uint8)
    class_by_byte[: SPACE + 1] = _WHITE
    class_by_byte[ord("0") : ord("9") + 1] = _DIGIT
    class_by_byte[ord("a") : ord("z") + 1] = class_by_byte[0x80:] = _LETTER
    classes = class_by_byte[data]
    in_word = classes != _WHITE
    is_start = (classes != np.roll(classes, 1)) | (classes == _DIGIT)
    return _split_at_boundaries(
        data[in_word],
        lengths_to_offsets(in_word)[offsets],
        np.append(is_start[in_word], True),
    )


def _split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> pa.ListArray:
    """Split each row's bytes at the positions flagged in ``is_boundary``."""
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    parts = pa.Array.from_buffers(
        pa.binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return list_array(parts, np.searchsorted(boundaries, offsets.astype(np.int32)))
