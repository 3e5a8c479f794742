"""Change-feed routing: split the shop database's change log into entity topics.

A decoded change entry names its database, table, entry type (row data or a
transaction marker) and change type, and holds the changed rows as lists of
(column name, value text) pairs after the change.  An entry may be delivered
more than once with the same ``seq``.

Routing rules (everything else is dropped, every DELETE included):

==============  =================  ================
table           change types       topic
==============  =================  ================
order_info      INSERT             order
order_detail    INSERT             order_detail
user_info       INSERT, UPDATE     user
==============  =================  ================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import after_image_map

SHOP_DATABASE = "shopdb"
ROW_DATA = "ROWDATA"

# (source table, routed change types, topic)
ROUTES = [
    ("order_info", ("INSERT",), "order"),
    ("order_detail", ("INSERT",), "order_detail"),
    ("user_info", ("INSERT", "UPDATE"), "user"),
]

# Every version of an order, its later changes included.
ORDER_VERSIONS = [("order_info", ("INSERT", "UPDATE"), "order")]

ROUTED_COLUMNS = ["seq", "row_pos", "topic", "arrival_time", "after"]


def route_topic(table_name: Column | str = "table_name", event_type: Column | str = "event_type", routes=ROUTES) -> Column:
    """Topic of a change by table and change type; null when it is not routed."""
    table = F.col(table_name) if isinstance(table_name, str) else table_name
    change = F.col(event_type) if isinstance(event_type, str) else event_type
    expr = None
    for source, changes, topic in routes:
        cond = (table == F.lit(source)) & change.isin(*changes)
        expr = F.when(cond, F.lit(topic)) if expr is None else expr.when(cond, F.lit(topic))
    return expr


def cdc_row_changes(entries: DataFrame, database: str = SHOP_DATABASE) -> DataFrame:
    """Row-data entries of one database (transaction markers and other databases dropped).

    Both conditions are plain column comparisons, so they reach the Parquet scan
    as pushed filters.
    """
    return entries.where((F.col("database") == F.lit(database)) & (F.col("entry_type") == F.lit(ROW_DATA)))


def routable_changes(entries: DataFrame, database: str = SHOP_DATABASE, routes=ROUTES) -> DataFrame:
    """Row changes of the routed tables and change types: a superset of what is routed.

    Written as IN lists so the scan can skip other tables' entries; the exact
    routing rule is applied afterwards.
    """
    tables = [source for source, _, _ in routes]
    changes = sorted({c for _, cs, _ in routes for c in cs})
    return cdc_row_changes(entries, database).where(
        F.col("table_name").isin(*tables) & F.col("event_type").isin(*changes)
    )


def cdc_split(entries: DataFrame, database: str = SHOP_DATABASE, routes=ROUTES) -> DataFrame:
    """One row per changed row of a routed entry: seq, row_pos (1-based), topic, arrival_time, after.

    ``after`` maps each column name to its value text (a repeated name keeps its
    last value).  Entries are filtered and routed before the de-duplication
    shuffle, so markers, DDL and other databases never cross the network.
    """
    routed = (
        routable_changes(entries, database, routes)
        .select("seq", "arrival_time", route_topic(routes=routes).alias("topic"), "rows")
        .where(F.col("topic").isNotNull())
        .dropDuplicates(["seq"])
    )
    rows = routed.select("seq", "arrival_time", "topic", F.posexplode("rows").alias("pos", "row"))
    return rows.select(
        "seq",
        (F.col("pos") + 1).cast("int").alias("row_pos"),
        "topic",
        "arrival_time",
        after_image_map(F.col("row.after_columns")).alias("after"),
    )


def topic_records(routed: DataFrame) -> DataFrame:
    """Routed rows as topic records: the after image as a JSON object in ``value``."""
    return routed.select("topic", "seq", "row_pos", "arrival_time", F.to_json("after").alias("value"))


def cdc_entry_audit(entries: DataFrame) -> DataFrame:
    """Entries and changed rows per (database, table, entry type, change type), and routing.

    ``entries`` counts distinct ``seq``; ``changed_rows`` sums row counts over
    distinct entries; ``replayed_entries`` counts seq values delivered more
    than once; ``routed`` tells whether :func:`cdc_split` sends the group to a topic.
    """
    keys = ["database", "table_name", "entry_type", "event_type"]
    per_seq = entries.groupBy("seq", *keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.size("rows")).alias("n_rows"),
    )
    routed = (
        (F.col("database") == F.lit(SHOP_DATABASE))
        & (F.col("entry_type") == F.lit(ROW_DATA))
        & route_topic().isNotNull()
    )
    return per_seq.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.greatest(F.col("n_rows"), F.lit(0))).cast("long").alias("changed_rows"),
        F.coalesce(F.max(routed), F.lit(False)).alias("routed"),
        F.count_if(F.col("copies") > 1).alias("replayed_entries"),
    ).select(*keys, "entries", "changed_rows", "routed", "replayed_entries")
