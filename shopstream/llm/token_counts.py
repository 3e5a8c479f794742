"""Token counts without token ids: texts are split where no token can cross, and pieces are counted in batches.

White space always separates tokens of a tokenizer that drops it, so a text's
length is the sum of the lengths of its words.  Words repeat: a worker
remembers the lengths of those it has met and sends only new ones to the
tokenizer, for batches of texts of about equal size in bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shopstream.llm.frames import add_per_text, by_size

BATCH_BYTES = 1 << 20
MAX_KNOWN = 400_000
MAX_WORD_BYTES = 100


class PieceCounter:
    """Counts tokens word by word; remembers at most ``MAX_KNOWN`` short words between batches."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, int] = {}

    def count(self, texts: list[bytes]) -> list[int]:
        """Token counts of whole texts; the words that are new in any of them are encoded together."""
        split = [text.split() for text in texts]
        words = set(chain.from_iterable(split))
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > MAX_KNOWN:
            self.known.clear()
            new = list(words)
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        self.known.update((w, len(e)) for w, e in zip(new, encoded))
        counts = [sum(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > MAX_WORD_BYTES:
                del self.known[word]
        return counts


@cache
def counter(path: str) -> PieceCounter:
    """The worker's own counter for a tokenizer file."""
    return PieceCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``) for every whole text.

    The tokenizer file must describe a tokenizer that drops white space.  It is
    read by the workers, so every machine needs it at this path.  No begin, end
    or other special tokens are added; special strings inside a text count as
    the tokenizer treats them.  Null counts as empty: no bytes, no tokens.
    """

    def rows(texts: Iterable[bytes | None]) -> Iterator[tuple]:
        for batch in by_size((t or b"" for t in texts), BATCH_BYTES):
            for text, n in zip(batch, counter(tokenizer_path).count(batch)):
                yield len(text), n, n > limit

    return add_per_text(docs, {"n_bytes": "long", "n_tokens": "long", "over_limit": "boolean"}, rows, as_bytes=True)
