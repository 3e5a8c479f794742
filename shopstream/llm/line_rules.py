"""Line-first quality cleaning: judge every line, drop the bad ones, then judge what is left of the document.

A line fails when it is mostly punctuation, a piece of page navigation, or
boilerplate.  A document is rejected when its failed lines hold more than half
of its characters.  The document's own repetition and length are judged before.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from shopstream.llm.frames import add_per_text

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
MAX_PUNCTUATION_SHARE = 0.15
MAX_WORDS_PER_ENTRY = 6
MAX_MENU_WORDS = 12
MAX_BOILERPLATE_WORDS = 40
MIN_KEPT_SHARE = 0.5
MIN_WORDS = 50

#: Menu entries: a short line made of these alone is navigation, as is one cut up by separators.
MENU_WORDS = frozenset(
    b"about account back blog cart close contact faq help home login logout menu more next news page previous "
    b"privacy register search share sign in up us terms top".split()
)
SEPARATORS = re.compile(rb"\||>>|\xc2\xbb|\xe2\x80\xba|\xe2\x80\xa2|\xc2\xb7")
BOILERPLATE = re.compile(
    rb"all rights reserved|accept (all )?cookies|we use cookies|enable javascript|terms of (use|service)|privacy policy"
    rb"|subscribe to our newsletter|lorem ipsum|click here to|\xc2\xa9 ?\d{4}"
)

FIELDS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "n_lines": "long", "n_bad_lines": "long", "clean_text": "string", "base_failed": "boolean", "kept": "boolean",
}


def line_fails(line: bytes) -> str | None:
    """The rule that a line with words breaks (punctuation, navigation or boilerplate), or None."""
    solid = len(line.translate(None, SPACE))
    marks = solid - len(line.translate(None, SPACE + PUNCTUATION))
    if solid >= 8 and marks > MAX_PUNCTUATION_SHARE * solid:
        return "punctuation"
    n_words = line.count(b" ") + 1
    if len(SEPARATORS.findall(line)) >= max(2, n_words / MAX_WORDS_PER_ENTRY):
        return "navigation"
    if n_words <= MAX_MENU_WORDS and MENU_WORDS.issuperset(line.lower().split()):
        return "navigation"
    if n_words <= MAX_BOILERPLATE_WORDS and BOILERPLATE.search(line.lower()):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words inside windows of ``size`` words that occur at least twice in the text."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    window = ids[:n]
    for k in range(1, size):
        if k > 1:  # renumber, so that the products stay small for any number of words
            window = np.unique(window, return_inverse=True)[1]
        window = window * len(numbers) + ids[k:n + k]
    _, inverse, counts = np.unique(window, return_inverse=True, return_counts=True)
    repeated = counts[inverse] > 1
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[k:n + k] |= repeated
    return int(covered.sum())


def judge(texts: Iterable[bytes | None]) -> Iterator[tuple]:
    for text in texts:
        text = text or b""
        words = text.split()
        solid = text.translate(None, SPACE)
        word_chars = len(solid.translate(None, bytes(range(128, 192))))  # without UTF-8 continuation bytes
        n_symbols = len(text) - len(text.translate(None, SYMBOLS))
        lines = text.split(b"\n")
        with_words = [line for line in lines if line.strip()]
        good = [line for line in lines if not line.strip() or line_fails(line.strip()) is None]
        clean = b"\n".join(good)
        n_repeat = repeated_words(words)
        base_failed = len(words) < MIN_WORDS or 100 * n_repeat > 50 * len(words)
        kept = not base_failed and len(clean.translate(None, SPACE)) >= MIN_KEPT_SHARE * len(solid)
        yield (len(words), word_chars, n_symbols, len(with_words) - len(set(with_words)), n_repeat,
               len(lines), len(lines) - len(good), clean.decode("utf-8", "replace"), base_failed, kept)


def clean_lines(docs: DataFrame) -> DataFrame:
    """Add the text without its failed lines, the counts behind the verdict, and ``kept``.

    Words are runs of anything but ASCII white space.  A null or empty text has
    no words, one empty line and is not kept.  Every row is judged on its own,
    so repeated rows repeat their result; columns of the same names as the
    results are replaced, others stay.
    """
    return add_per_text(docs, FIELDS, judge, as_bytes=True)
