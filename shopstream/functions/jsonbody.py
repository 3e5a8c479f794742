"""JSON columns for app log bodies and change rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

END_MARK = "_end_of_text"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(text: Column | str, parsed: Column | None = None) -> Column:
    """True when the text is a complete JSON object (not truncated, not another JSON value).

    ``parsed`` is what :func:`parse_object` made of the text, where that is at
    hand; else the text is parsed for this alone.
    """
    return parsed_is_object(parse_object(text, "type string") if parsed is None else parsed)


def stamp_json(body: Column | str, ts_ms: Column | str) -> Column:
    """The body as JSON object text with ``ts`` replaced by (or set to) ``ts_ms`` as a number.

    Every other field keeps its JSON value and type: values are carried as
    VARIANT, so numbers stay numbers and nested objects stay objects.
    """
    fields = F.from_json(_col(body), "map<string,variant>")
    rest = F.map_filter(fields, lambda k, v: k != F.lit("ts"))
    head = F.concat(F.lit('{"ts":'), _col(ts_ms).cast("string"))
    tail = F.when(F.size(rest) == 0, F.lit("}")).otherwise(
        F.concat(F.lit(","), F.substring(F.to_json(rest), 2, 1 << 30))
    )
    return F.concat(head, tail)


def after_image_map(after_columns: Column | str) -> Column:
    """(name, value) pairs of a changed row as a map; a repeated name keeps its last value.

    Pairs with a null name are dropped (a map key cannot be null).  Values are
    kept as sent, nulls included.
    """
    cols = _col(after_columns)
    last_of_name = F.filter(
        cols,
        lambda x, i: x["name"].isNotNull()
        & ~F.exists(F.slice(cols, i + 2, F.greatest(F.size(cols), F.lit(1))), lambda y: y["name"].eqNullSafe(x["name"])),
    )
    return F.map_from_entries(last_of_name)


def parse_object(text: Column | str, schema: str) -> Column:
    """Parse text as a list of JSON objects with the DDL ``schema``, followed by a mark; valid text gives a list of two.

    The mark can only be read where the text is one complete JSON value:
    truncated text, trailing characters and single quotes give null, a closing
    bracket hides the mark, and several objects make a longer list.  See
    :func:`parsed_is_object` and :func:`parsed_object`.
    """
    listed = F.concat(F.lit("["), _col(text), F.lit(f',{{"{END_MARK}":"1"}}]'))
    return F.from_json(listed, f"array<struct<{schema}, {END_MARK} string>>", {"allowSingleQuotes": "false"})


def parsed_is_object(parsed: Column) -> Column:
    """True when the text given to :func:`parse_object` was one complete JSON object."""
    marked = (F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & F.get(parsed, F.lit(1))[END_MARK].isNotNull()
    return F.coalesce(marked, F.lit(False))


def plain_numbers(fields: Column, names: list[str], text: Column | str) -> Column:
    """The fields parsed from ``text`` with numbers in plain decimals: 10000000000, not 1.0E10.

    Text that looks like such a number is kept as sent.  Only rows with one of
    either are parsed again to tell which it is.
    """
    values = F.array(*[fields[n] for n in names])
    doubtful = F.exists(values, lambda v: v.contains("E") & v.rlike(r"^-?[0-9][.][0-9]+E-?[0-9]+$"))
    whole = F.try_parse_json(_col(text))

    def plain(name: str) -> Column:
        exact = F.try_variant_get(whole, f"$.{name}", "string")
        is_text = F.schema_of_variant(F.try_variant_get(whole, f"$.{name}", "variant")) == "STRING"
        number = exact.cast("double")
        digits = F.when(F.abs(number) < 1, number.try_cast("decimal(38,37)").cast("string")).otherwise(
            F.coalesce(number.try_cast("decimal(38,10)"), number.try_cast("decimal(38,0)")).cast("string"))
        short = F.regexp_replace(F.regexp_replace(digits, r"([.][0-9]*?)0+$", "$1"), r"[.]$", "")
        return F.when(is_text | ~exact.contains("E"), exact).otherwise(F.coalesce(short, exact)).alias(name)

    return F.when(doubtful, F.struct(*[plain(n) for n in names])).otherwise(F.struct(*[fields[n].alias(n) for n in names]))


def parsed_object(parsed: Column) -> Column:
    """The fields of the first object found by :func:`parse_object`; null if there is none."""
    return F.get(parsed, F.lit(0))
