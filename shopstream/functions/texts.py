"""Text columns: search tokens, phone masking, alert ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is one Han character, or a maximal run of other letters and digits.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def search_tokens(text: Column | str) -> Column:
    """Split text into lower-case search terms.

    Lower-cases (no other Unicode normalisation), then takes each Han character
    alone and each maximal run of other letters or digits; everything else
    separates.  Null text gives null.
    """
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def has_all_tokens(name_tokens: Column | str, query_tokens: Column | str) -> Column:
    """True when the query has at least one token and every one is in the name.

    An empty or null query matches nothing.
    """
    q = _col(query_tokens)
    n = _col(name_tokens)
    return F.coalesce((F.size(q) > 0) & (F.size(F.array_except(q, n)) == 0), F.lit(False))


def mask_phone(phone: Column | str) -> Column:
    """First 3 characters, '****', then the last 4 characters; null stays null.

    Short values are masked the same way and so stay readable: '12345' gives
    '123****2345' and '' gives '****'.
    """
    p = _col(phone)
    return F.when(p.isNotNull(), F.concat(F.left(p, F.lit(3)), F.lit("****"), F.right(p, F.lit(4))))


def alert_id(mid: Column | str, ts_ms: Column | str) -> Column:
    """'<device>-<epoch minute>': at most one stored alert per device per minute."""
    minute = F.floor(_col(ts_ms) / F.lit(60_000)).cast("long").cast("string")
    return F.concat(_col(mid), F.lit("-"), minute)
