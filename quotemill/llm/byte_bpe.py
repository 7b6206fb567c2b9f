"""Batch text encoding with a byte-level BPE tokenizer file, tokenizing each distinct word only once."""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from quotemill.llm.batches import (
    dictionary_encode_parts,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# The regex that the byte-level pre-tokenizer uses to split text before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# These bytes map to their own code points in a vocabulary. The rest map, in order, to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_MAX_PLAIN_WORD_LENGTH = 256


class ByteBpe:
    """Byte-level BPE encoder that matches ``tokenizers``, adding no special tokens and encoding their strings as text.

    Plain words take a fast path through ``tiktoken`` with the same vocabulary, which is several times faster. The
    instance stores the tokenizer file's contents, so executors do not need a copy of the file.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        non_printable_bytes = (
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        )
        byte_decoder = dict(enumerate(non_printable_bytes, 256))
        vocab = config["model"]["vocab"]
        self.tokens = [
            token.translate(byte_decoder).encode("latin-1")
            for token in sorted(vocab, key=vocab.get)
        ]
        self._token_lengths = np.array([len(token) for token in self.tokens])

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        ranks = {token: rank for rank, token in enumerate(self.tokens)}
        return tiktoken.Encoding(
            "byte_bpe", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. Texts must be valid UTF-8."""
        buffer = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        data = np.frombuffer(buffer, np.uint8)
        # No token spans a non-whitespace character and the following space, so it is safe to split there.
        is_boundary = np.append(data == 0x20, True)
        is_boundary[1:] &= _ends_non_whitespace(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        word_indices, unique_words = dictionary_encode_parts(buffer, boundaries)
        ids, starts, lengths = self._encode_words(unique_words)
        lengths = lengths[word_indices]
        return (
            ids[concat_ranges(starts[word_indices], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _encode_words(self, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of all words, along with each word's start offset and token count."""
        buffer, offsets = flatten_bytes(words)
        data = np.frombuffer(buffer, np.uint8)
        is_plain = (data[offsets[:-1]] == 0x20) & _ends_non_whitespace(data)[
            offsets[1:] - 1
        ]
        is_plain &= np.diff(offsets) <= _MAX_PLAIN_WORD_LENGTH

        # Plain words tokenize independently, so encode them as one text and recover their boundaries from byte lengths.
        buffer, offsets = flatten_bytes(words.filter(is_plain))
        plain_ids = self._fast.encode_to_numpy(buffer.decode(), disallowed_special=())
        fallback_ids = [
            np.array(
                self._general.encode(word.decode(), add_special_tokens=False).ids,
                np.uint32,
            )
            for word in words.filter(~is_plain).to_pylist()
        ]
        plain_offsets = np.searchsorted(
            lengths_to_offsets(self._token_lengths[plain_ids]), offsets
        )
        fallback_offsets = len(plain_ids) + lengths_to_offsets(
            [len(ids) for ids in fallback_ids]
        )

        starts, lengths = np.empty((2, len(words)), np.int64)
        for mask, token_offsets in (
            (is_plain, plain_offsets),
            (~is_plain, fallback_offsets),
        ):
            starts[mask], lengths[mask] = token_offsets[:-1], np.diff(token_offsets)
        return np.concatenate([plain_ids, *fallback_ids]), starts, lengths


def _ends_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that cannot end a whitespace character. Non-ASCII whitespace has lead byte C2 or E1-E3."""
    is_non_whitespace = data > 0x20
    is_non_whitespace[1:] &= data[:-1] != 0xC2
    is_non_whitespace[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return is_non_whitespace
