"""Helpers shared by the text operators: Arrow columns computed per text, and tables stored between jobs."""

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import new_run_dir

ARROW_TYPES = {
    "boolean": pa.bool_(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64(),
    "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}


def values(column: pa.Array, step: int = 256) -> Iterator:
    """The column's values as Python objects, converted a few at a time to bound memory."""
    for start in range(0, len(column), step):
        yield from column.slice(start, step).to_pylist()


def by_size(texts: Iterable, size: int) -> Iterator[list]:
    """Lists of neighbouring texts; each ends with the text that brings it to ``size``."""
    batch, total = [], 0
    for text in texts:
        batch.append(text)
        total += len(text)
        if total >= size:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def pieces(text: bytes, word: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """A text in pieces of about ``size`` bytes, none of which ends inside a run of the character class ``word``."""
    if len(text) <= size:
        return iter([text])
    return (m.group() for m in re.finditer(rb"(?s).{1,%d}%s*" % (size, word), text))


def add_per_text(docs: DataFrame, fields: dict[str, str], rows: Callable[[Iterable], Iterable[tuple]],
                 text: str = "text", as_bytes: bool = False) -> DataFrame:
    """Add the columns ``fields`` (name to type), computed from each text in Arrow batches.

    ``rows`` turns an iterable of texts (None for null; UTF-8 bytes with
    ``as_bytes``) into one tuple per text.  Existing columns of the same names
    are replaced; all others pass through without entering Python.
    """
    types = [ARROW_TYPES[t] for t in fields.values()]

    def compute(column: pa.Array) -> pa.Array:
        columns = list(zip(*rows(values(column)))) or [()] * len(types)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], list(fields))

    source = F.col(text).cast("binary") if as_bytes else F.col(text)
    result = F.arrow_udf(compute, "struct<" + ",".join(f"{n}:{t}" for n, t in fields.items()).replace("long", "bigint") + ">")(source)
    return docs.withColumns({name: result[name] for name in fields})


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    Later jobs then start from files that survive the loss of any executor.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
