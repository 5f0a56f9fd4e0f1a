"""A byte-level BPE vocabulary, read from a file in the ``tokenizer.json`` format."""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from skygap.llm.bpe.merging import MergeTable

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


@dataclass(frozen=True)
class Vocabulary:
    """All that tasks need in order to encode and decode.

    Attributes:
        symbols: The id of each byte inside a word (row 0) and at its end (row 1); -1 if it has none.
        special: The ids of the strings that are one token wherever they occur.
        spellings: What each id decodes to, and ``separator`` what is put between two of them.
        text_rules: The file without its model: how text is normalised and cut into words.
    """

    merges: MergeTable
    symbols: np.ndarray
    special: dict[str, int]
    spellings: list[bytes | None]
    separator: bytes
    text_rules: str

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Read a file on the submitting machine. No word of its rules may go on across the end of a run of non-space.

        Raises:
            ValueError: If the file asks for more than byte-level BPE with an optional word-end mark.
        """
        file = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(file)
        model = file["model"]
        ids = model["vocab"]
        word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int64,
        )

        alphabet = byte_alphabet()
        letters = sorted(alphabet, key=alphabet.get)
        symbols = np.array(
            [
                [ids.get(letter + mark, -1) for letter in letters]
                for mark in ("", word_end)
            ],
            np.int32,
        )

        special = {token["content"]: token["id"] for token in file["added_tokens"]}
        to_bytes = alphabet if file["decoder"] else {}
        spelled = {
            number: _token_to_bytes(token, to_bytes)
            for token, number in (ids | special).items()
        }
        rules = file | {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
            "post_processor": None,
        }
        return cls(
            merges=MergeTable(merges),
            symbols=symbols,
            special=special,
            spellings=[spelled.get(number) for number in range(max(spelled) + 1)],
            separator=b"" if file["decoder"] else b" ",
            text_rules=json.dumps(rules),
        )


def _validate_tokenizer_config(file: dict) -> None:
    asked = [option for option in _UNSUPPORTED_OPTIONS if file["model"].get(option)]
    asked += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in file["added_tokens"])
    ]
    if file["model"]["type"] != "BPE":
        asked.append(file["model"]["type"])
    if file["decoder"] and file["decoder"]["type"] != "ByteLevel":
        asked.append(file["decoder"]["type"])
    cutter = file["pre_tokenizer"] or {}
    last = cutter.get("pretokenizers", [cutter])[-1]
    if last.get("type") != "ByteLevel" or last["add_prefix_space"]:
        asked.append("symbols other than the text's own bytes")
    if asked:
        raise ValueError(f"unsupported tokenizer features: {', '.join(asked)}")


def byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write a visible byte as itself, and the others as the characters from U+0100 on."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + place): byte for place, byte in enumerate(hidden)
    }


def _token_to_bytes(token: str, alphabet: dict[str, int]) -> bytes:
    return (
        bytes(map(alphabet.get, token))
        if alphabet.keys() >= set(token)
        else token.encode()
    )
