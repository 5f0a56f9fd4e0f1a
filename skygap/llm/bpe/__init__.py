"""Byte-pair encoding (BPE) and decoding with a published vocabulary, using batched merge rounds in NumPy."""

from skygap.llm.bpe.codec import decode_tokens, encode_and_decode, encode_texts
from skygap.llm.bpe.vocabulary import Vocabulary

__all__ = ["Vocabulary", "decode_tokens", "encode_and_decode", "encode_texts"]
