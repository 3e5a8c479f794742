"""Byte-level BPE encoding by tree concatenation, and decoding.

A long text is cut into leaves that are encoded side by side.  Neighbours are
then joined, pair by pair up the tree: a window around the join is encoded
afresh and grows until its first tokens equal the left side's and its last
tokens the right side's.  Adjacent tokens that stand together in one correct
encoding also do so in any other, so the joined tokens are those of the whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopstream.llm.frames import add_per_text, by_size

BATCH_CHARS = 1 << 18
LEAF_BYTES = 8192
WINDOW_BYTES = 64
AGREEING_TOKENS = 4
MAX_KNOWN = 150_000
MAX_PIECE = 100

#: White space and then other characters.  No token crosses the place where white space begins.  ASCII 28 to 31
#: are white space for Python's patterns but not for the tokenizer.
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: visible ones for themselves, then from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TreeEncoder:
    """Encodes texts of any length with one byte-level BPE vocabulary."""

    def __init__(self, path: str, leaf_bytes: int = LEAF_BYTES, window_bytes: int = WINDOW_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf_bytes, self.window_bytes = leaf_bytes, window_bytes
        self.known: dict[str, bytes] = {}  # ids of pieces as packed 32-bit numbers
        alphabet, added = byte_alphabet(), self.tokenizer.get_added_tokens_decoder()
        self.bytes_of = {i: bytes(alphabet[c] for c in token)
                         for token, i in self.tokenizer.get_vocab().items() if i not in added}
        self.bytes_of |= {i: token.content.encode() for i, token in added.items()}

    def encode_leaves(self, leaves: list[str]) -> list[np.ndarray]:
        """Token ids of short texts; pieces not met before go to the tokenizer in one batch."""
        split = [PIECE.findall(leaf) for leaf in leaves]
        pieces = set(chain.from_iterable(split))
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > MAX_KNOWN:
            self.known.clear()
            new = list(pieces)
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update((p, np.array(e.ids, np.int32).tobytes()) for p, e in zip(new, encoded))
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, s)), np.int32) for s in split]
        for piece in new:
            if len(piece) > MAX_PIECE:
                del self.known[piece]
        return ids

    def cuts(self, text: bytes) -> list[int]:
        """Ends of the leaves, at equal distances but never inside a character."""
        n = max(1, -(-len(text) // self.leaf_bytes))
        ends = [len(text) * k // n for k in range(n + 1)]
        for k in range(1, n):
            while ends[k] < len(text) and text[ends[k]] & 0xC0 == 0x80:
                ends[k] += 1
        return ends

    def join(self, text: bytes, middle: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens of two neighbouring parts that meet at ``middle``."""
        inside = lambda at: at < len(text) and text[at] & 0xC0 == 0x80
        window, i, start, j, end = self.window_bytes, len(left), middle, 0, middle
        while True:
            while i and (middle - start < window or inside(start)):
                i -= 1
                start -= len(self.bytes_of[int(left[i])])
            while j < len(right) and (end - middle < window or inside(end)):
                end += len(self.bytes_of[int(right[j])])
                j += 1
            fresh = self.encode_leaves([text[start:end].decode()])[0]
            k = AGREEING_TOKENS
            left_agrees = not i or len(left) - i >= k and np.array_equal(fresh[:k], left[i:i + k])
            right_agrees = j == len(right) or j >= k and np.array_equal(fresh[-k:], right[j - k:j])
            if left_agrees and right_agrees:
                return np.concatenate([left[:i], fresh, right[j:]])
            window *= 4

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of whole texts; the leaves of all of them are encoded together."""
        data = [t.encode() for t in texts]
        ends = [self.cuts(d) for d in data]
        leaves = self.encode_leaves([d[a:b].decode() for d, e in zip(data, ends) for a, b in zip(e, e[1:])])
        encoded, at = [], 0
        for text, cuts in zip(data, ends):
            parts, starts = leaves[at:at + len(cuts) - 1], cuts[:-1]
            at += len(parts)
            while len(parts) > 1:
                pairs = [self.join(text, starts[k + 1], parts[k], parts[k + 1]) if k + 1 < len(parts) else parts[k]
                         for k in range(0, len(parts), 2)]
                parts, starts = pairs, starts[::2]
            encoded.append(parts[0])
        return encoded

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids, special ones included; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@cache
def encoder(path: str) -> TreeEncoder:
    """The worker's own encoder for a tokenizer file."""
    return TreeEncoder(path)


def encode_text(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids`` (array<int>) for every whole text; null and empty texts give an empty array.

    No special tokens are added; special strings inside a text become their
    token, as the tokenizer does by default.  Every machine needs the tokenizer
    file at this path.  An existing column ``token_ids`` is replaced.
    """

    def rows(texts: Iterable[str | None]) -> Iterator[tuple]:
        for batch in by_size((t or "" for t in texts), BATCH_CHARS):
            yield from zip(encoder(tokenizer_path).encode(batch))

    return add_per_text(docs, {"token_ids": "array<int>"}, rows)


def decode_ids(ids: str | Column, tokenizer_path: str) -> Column:
    """The text of a column of token ids, special tokens included; null gives an empty text."""

    def decode(column: pa.Array) -> pa.Array:
        text_of = encoder(tokenizer_path).decode
        ids, ends = column.fill_null([]).flatten().to_numpy(zero_copy_only=False), np.cumsum(column.value_lengths().fill_null(0))
        return pa.array([text_of(ids[a:b].tolist()) for a, b in zip(np.append(0, ends), ends)], pa.string())

    return F.arrow_udf(decode, "string")(ids)
