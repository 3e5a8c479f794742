"""Reference SQL (DuckDB dialect) for the queries whose result can be stated exactly.

Each constant is one self-contained query over the raw tables registered as
views under their own names (``app_log_lines``, ``cdc_entries``,
``search_requests``, ``device_reviews``).  They are written independently of the
Spark plans -- plain SQL over the same rules -- and the test suite compares
both.  Approximate and learned queries have no entry.
"""

from __future__ import annotations

# -- shared building blocks (CTE bodies) ---------------------------------------

_LOG_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs", "evid", "pgid", "npgid", "itemid"]


def _log_field(name: str) -> str:
    return f"CASE WHEN is_obj THEN json_extract_string(body, '$.{name}') END AS {name}"


APP_LOG_CTES = f"""
log_lines AS (
    SELECT line_id, any_value(received_ms) AS received_ms, any_value(body) AS body
    FROM app_log_lines GROUP BY line_id
),
log_checked AS (
    SELECT line_id, received_ms, body,
           COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, FALSE) AS is_obj
    FROM log_lines
),
log_fields AS (
    SELECT line_id, received_ms, body, is_obj,
           {", ".join(_log_field(f) for f in _LOG_FIELDS)},
           received_ms AS ts,
           DATE '1970-01-01' + CAST(floor(received_ms / 86400000) AS INTEGER) AS log_date,
           lpad(CAST(CAST(floor(received_ms / 3600000) AS BIGINT) % 24 AS VARCHAR), 2, '0') AS log_hour
    FROM log_checked
),
log_kinds AS (
    SELECT *,
           CASE WHEN NOT is_obj THEN 'not_json' WHEN mid IS NULL OR mid = '' THEN 'no_mid' END AS reason,
           CASE WHEN NOT is_obj OR mid IS NULL OR mid = '' THEN 'reject'
                WHEN type = 'startup' THEN 'startup' ELSE 'event' END AS kind
    FROM log_fields
),
startup_logs AS (
    SELECT line_id, mid, uid, appid, area, os, ch, type, vs, ts, log_date, log_hour
    FROM log_kinds WHERE kind = 'startup'
),
event_logs AS (
    SELECT line_id, mid, uid, appid, area, os, type, evid, pgid, npgid, itemid, ts, log_date, log_hour
    FROM log_kinds WHERE kind = 'event'
),
all_logs AS (
    SELECT line_id, kind, mid, uid, evid, ts, log_date FROM log_kinds WHERE kind <> 'reject'
),
dau AS (
    SELECT * FROM startup_logs
    QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, line_id) = 1
),
first_seen AS (
    SELECT mid, min(ts) AS first_ts,
           DATE '1970-01-01' + CAST(floor(min(ts) / 86400000) AS INTEGER) AS first_date,
           lpad(CAST(CAST(floor(min(ts) / 3600000) AS BIGINT) % 24 AS VARCHAR), 2, '0') AS first_hour
    FROM startup_logs GROUP BY mid
)
"""


def _after(name: str) -> str:
    """Value of the last after-image pair with this column name."""
    return f"list_extract(list_filter(cols, lambda x: x.name = '{name}'), -1).value"


CDC_CTES = f"""
routed_entries AS (
    SELECT seq, any_value(arrival_time) AS arrival_time, any_value(topic) AS topic, any_value(rows) AS rows
    FROM (
        SELECT seq, arrival_time, rows,
               CASE WHEN table_name = 'order_info' AND event_type = 'INSERT' THEN 'order'
                    WHEN table_name = 'order_detail' AND event_type = 'INSERT' THEN 'order_detail'
                    WHEN table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE') THEN 'user'
               END AS topic
        FROM cdc_entries
        WHERE database = 'shopdb' AND entry_type = 'ROWDATA'
    )
    WHERE topic IS NOT NULL
    GROUP BY seq
),
routed_rows AS (
    SELECT seq, timezone('UTC', arrival_time) AS arrival_time, topic,
           CAST(generate_subscripts(rows, 1) AS INTEGER) AS row_pos, unnest(rows).after_columns AS cols
    FROM routed_entries
),
order_parsed AS (
    SELECT seq, row_pos, arrival_time,
           {_after("id")} AS id, {_after("province_id")} AS province_id, {_after("consignee")} AS consignee,
           {_after("consignee_tel")} AS consignee_tel, {_after("order_status")} AS order_status,
           {_after("payment_way")} AS payment_way, {_after("user_id")} AS user_id,
           {_after("total_amount")} AS total_amount_text, {_after("create_time")} AS create_time
    FROM routed_rows WHERE topic = 'order'
),
order_latest AS (
    SELECT *,
           CASE WHEN regexp_full_match(create_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                THEN try_strptime(create_time, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM order_parsed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_pos DESC) = 1
),
order_rows AS (
    SELECT id, province_id, consignee, consignee_tel, order_status, payment_way, user_id,
           TRY_CAST(trim(total_amount_text) AS DECIMAL(18,2)) AS total_amount,
           create_time, event_time, CAST(event_time AS DATE) AS create_date,
           strftime(event_time, '%H') AS create_hour, arrival_time, seq
    FROM order_latest WHERE event_time IS NOT NULL
),
order_table AS (
    SELECT id, user_id, province_id, order_status, payment_way,
           CASE WHEN consignee_tel IS NOT NULL THEN left(consignee_tel, 3) || '****' || right(consignee_tel, 4) END
               AS consignee_tel,
           total_amount, create_time, create_date, create_hour
    FROM order_rows
),
line_rows AS (
    SELECT id, order_id, sku_id, sku_name,
           TRY_CAST(trim(order_price_text) AS DECIMAL(18,2)) AS order_price,
           CASE WHEN regexp_full_match(trim(sku_num_text), '[+-]?[0-9]+') THEN TRY_CAST(trim(sku_num_text) AS INTEGER) END
               AS sku_num,
           arrival_time, seq
    FROM (
        SELECT seq, row_pos, arrival_time, {_after("id")} AS id, {_after("order_id")} AS order_id,
               {_after("sku_id")} AS sku_id, {_after("sku_name")} AS sku_name,
               {_after("order_price")} AS order_price_text, {_after("sku_num")} AS sku_num_text
        FROM routed_rows WHERE topic = 'order_detail'
    )
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_pos DESC) = 1
),
user_changes AS (
    SELECT seq, row_pos, {_after("id")} AS id, {_after("login_name")} AS login_name,
           {_after("user_level")} AS user_level, {_after("birthday")} AS birthday, {_after("gender")} AS gender
    FROM routed_rows WHERE topic = 'user'
),
user_dim AS (
    SELECT id, login_name, user_level, birthday, gender, seq
    FROM user_changes WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_pos DESC) = 1
)
"""


def _sale_ctes(tolerance_us: int | None, as_of: str = "2026-03-09") -> str:
    bound = "" if tolerance_us is None else (
        f"WHERE abs(epoch_us(l.arrival_time) - epoch_us(o.arrival_time)) <= {tolerance_us}"
    )
    return f"""
sale_pairs AS (
    SELECT l.id AS order_detail_id, l.order_id, o.order_status, o.create_time, o.user_id, l.sku_id,
           l.sku_name, l.order_price AS sku_price, o.create_date AS dt
    FROM line_rows l JOIN order_rows o ON l.order_id = o.id
    {bound}
),
sale_detail AS (
    SELECT p.order_detail_id, p.order_id, p.order_status, p.create_time, p.user_id, p.sku_id,
           u.gender AS user_gender,
           COALESCE(CAST(trunc(date_diff('day',
               CASE WHEN regexp_full_match(u.birthday, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(u.birthday AS DATE) END,
               DATE '{as_of}') / 365.0) AS INTEGER), 0) AS user_age,
           u.user_level, p.sku_price, p.sku_name, p.dt
    FROM sale_pairs p LEFT JOIN user_dim u ON p.user_id = u.id
)
"""


SALE_CTES = _sale_ctes(100_000_000)
BACKFILL_CTES = _sale_ctes(None)

# Search tokens: each Han character alone, or a maximal run of other letters and digits.
DUCKDB_TOKEN_PATTERN = r"\p{Han}|(?:[^\p{Han}\P{L}]|[^\p{Han}\P{N}])+"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip() for c in ctes) + "\n"


# -- app logs -----------------------------------------------------------------

STARTUP_LOGS_SQL = _with(APP_LOG_CTES) + "SELECT * FROM startup_logs"
EVENT_LOGS_SQL = _with(APP_LOG_CTES) + "SELECT * FROM event_logs"
LOG_REJECTS_SQL = _with(APP_LOG_CTES) + "SELECT line_id, reason, received_ms, body FROM log_kinds WHERE kind = 'reject'"

LATE_LOG_REPORT_SQL = _with(APP_LOG_CTES) + """
SELECT log_date, count(*) AS lines,
       count(*) FILTER (WHERE lag_ms > 10000) AS late_10s,
       count(*) FILTER (WHERE lag_ms > 3600000) AS late_1h,
       max(lag_ms) AS max_lag_ms
FROM (
    SELECT DATE '1970-01-01' + CAST(floor(received_ms / 86400000) AS INTEGER) AS log_date,
           greatest(COALESCE(max(received_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                             - received_ms, 0), 0) AS lag_ms
    FROM log_lines
)
GROUP BY log_date
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT 'app_log_lines' AS source, count(*) AS rows, count(DISTINCT line_id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT line_id FROM app_log_lines GROUP BY line_id HAVING count(*) > 1)) AS repeated_ids,
       count(*) - count(DISTINCT line_id) AS extra_rows
FROM app_log_lines
UNION ALL
SELECT 'cdc_entries', count(*), count(DISTINCT seq),
       (SELECT count(*) FROM (SELECT seq FROM cdc_entries GROUP BY seq HAVING count(*) > 1)),
       count(*) - count(DISTINCT seq)
FROM cdc_entries
"""

# -- activity -----------------------------------------------------------------

DAU_BUILD_SQL = _with(APP_LOG_CTES) + "SELECT * FROM dau"

FIRST_START_PER_HOUR_SQL = _with(APP_LOG_CTES) + """
SELECT log_date, log_hour, line_id, mid, uid, ts FROM startup_logs
QUALIFY row_number() OVER (PARTITION BY log_date, log_hour ORDER BY ts, line_id) = 1
"""

DAU_DAILY_SERIES_SQL = _with(APP_LOG_CTES) + """
SELECT d.log_date, d.dau, COALESCE(n.new_devices, 0) AS new_devices, d.dau - COALESCE(n.new_devices, 0) AS returning
FROM (SELECT log_date, count(DISTINCT mid) AS dau FROM startup_logs GROUP BY log_date) d
LEFT JOIN (SELECT first_date AS log_date, count(*) AS new_devices FROM first_seen GROUP BY first_date) n
USING (log_date)
"""

DEVICE_RETENTION_SQL = _with(APP_LOG_CTES) + """
, cohorts AS (SELECT first_date AS cohort_date, count(*) AS cohort_size FROM first_seen GROUP BY first_date),
last_day AS (SELECT max(log_date) AS last_date FROM startup_logs),
grid AS (
    SELECT c.cohort_date, c.cohort_size, d.day_n
    FROM cohorts c, (SELECT unnest(range(0, 7)) AS day_n) d, last_day
    WHERE c.cohort_date + CAST(d.day_n AS INTEGER) <= last_day.last_date
),
active AS (
    SELECT f.first_date AS cohort_date, date_diff('day', f.first_date, s.log_date) AS day_n, count(DISTINCT s.mid) AS devices
    FROM (SELECT DISTINCT mid, log_date FROM startup_logs) s JOIN first_seen f USING (mid)
    GROUP BY 1, 2
)
SELECT g.cohort_date, CAST(g.day_n AS INTEGER) AS day_n, g.cohort_size, COALESCE(a.devices, 0) AS devices,
       COALESCE(a.devices, 0) / g.cohort_size AS rate
FROM grid g LEFT JOIN active a ON a.cohort_date = g.cohort_date AND a.day_n = g.day_n
"""

DEVICE_ACTIVITY_PROFILE_SQL = _with(APP_LOG_CTES) + """
SELECT mid, min(ts) AS first_ts, max(ts) AS last_ts, CAST(count(DISTINCT log_date) AS INTEGER) AS active_days,
       count(*) FILTER (WHERE kind = 'startup') AS startups, count(*) FILTER (WHERE kind = 'event') AS events,
       count(DISTINCT uid) AS accounts
FROM all_logs GROUP BY mid
"""

DEVICE_SESSIONS_SQL = _with(APP_LOG_CTES) + """
SELECT mid, min(ts) AS session_start, max(ts) AS session_end, count(*) AS logs,
       count(*) FILTER (WHERE kind = 'startup') AS startups, count(*) FILTER (WHERE kind = 'event') AS events,
       count(DISTINCT uid) AS accounts
FROM (
    SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 1800000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY mid ORDER BY ts, line_id ROWS UNBOUNDED PRECEDING) AS session_no
    FROM (SELECT *, lag(ts) OVER (PARTITION BY mid ORDER BY ts, line_id) AS prev_ts FROM all_logs)
)
GROUP BY mid, session_no
"""

SHARED_DEVICE_ACCOUNTS_SQL = _with(APP_LOG_CTES) + """
SELECT log_date, mid, count(DISTINCT uid) AS accounts, count(*) AS logs,
       count(*) FILTER (WHERE kind = 'event' AND evid = 'coupon') AS coupon_claims
FROM all_logs GROUP BY log_date, mid HAVING count(DISTINCT uid) >= 5
"""

ACTION_DAILY_COUNTS_SQL = _with(APP_LOG_CTES) + """
SELECT log_date, evid, count(*) AS events, count(DISTINCT mid) AS devices, count(DISTINCT uid) AS accounts
FROM event_logs WHERE evid IS NOT NULL GROUP BY log_date, evid
"""

ITEM_CLICK_TOP_SQL = _with(APP_LOG_CTES) + """
SELECT log_date, CAST(rank AS INTEGER) AS rank, itemid, clicks, devices FROM (
    SELECT log_date, itemid, count(*) AS clicks, count(DISTINCT mid) AS devices,
           row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, itemid) AS rank
    FROM event_logs WHERE evid = 'clickItem' AND itemid IS NOT NULL
    GROUP BY log_date, itemid
) WHERE rank <= 10
"""

PAGE_TRANSITION_COUNTS_SQL = _with(APP_LOG_CTES) + """
SELECT pgid, npgid, count(*) AS transitions, count(DISTINCT mid) AS devices
FROM event_logs WHERE pgid IS NOT NULL AND npgid IS NOT NULL GROUP BY pgid, npgid
"""

COUPON_CLAIMS_BY_ITEM_SQL = _with(APP_LOG_CTES) + """
SELECT log_date, itemid, count(*) AS claims, count(DISTINCT uid) AS accounts, count(DISTINCT mid) AS devices
FROM event_logs WHERE evid = 'coupon' AND itemid IS NOT NULL GROUP BY log_date, itemid
"""

STARTUP_CHANNEL_DAILY_SQL = _with(APP_LOG_CTES) + """
SELECT log_date, ch, vs, count(*) AS startups, count(DISTINCT mid) AS devices, count(DISTINCT uid) AS accounts
FROM startup_logs GROUP BY log_date, ch, vs
"""

NEW_DEVICES_BY_CHANNEL_SQL = _with(APP_LOG_CTES) + """
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS first_date, ch, vs, count(*) AS new_devices
FROM (
    SELECT mid, ts, ch, vs FROM startup_logs
    QUALIFY row_number() OVER (PARTITION BY mid ORDER BY ts, line_id) = 1
)
GROUP BY ALL
"""

# -- coupon abuse -------------------------------------------------------------

ALERT_CTES = """
ev AS (SELECT mid, uid, evid, itemid, ts FROM event_logs WHERE evid IS NOT NULL),
ev_windows AS (
    SELECT ev.*, (floor(ts / 5000) - k) * 5000 AS w_start
    FROM ev, (SELECT unnest(range(0, 6)) AS k) ks
),
windows AS (
    SELECT mid, w_start,
           list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))) AS uids,
           list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))) AS item_ids,
           list(evid ORDER BY ts, evid) AS events,
           count(*) FILTER (WHERE evid = 'clickItem') AS clicks
    FROM ev_windows GROUP BY mid, w_start
),
alert_windows AS (
    SELECT mid, w_start, uids, item_ids, events FROM windows
    WHERE len(COALESCE(uids, [])) >= 3 AND clicks = 0
),
alerts AS (
    SELECT mid || '-' || CAST(CAST(floor(ts / 60000) AS BIGINT) AS VARCHAR) AS alert_id, mid, uids, item_ids, events, ts,
           DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS dt
    FROM (
        SELECT *, CAST(w_start + 30000 - 1 AS BIGINT) AS ts FROM alert_windows
    )
    QUALIFY row_number() OVER (PARTITION BY mid, floor(ts / 60000) ORDER BY w_start DESC) = 1
)
"""

COUPON_ALERT_WINDOWS_SQL = _with(APP_LOG_CTES, ALERT_CTES) + """
SELECT mid, make_timestamp(CAST(w_start * 1000 AS BIGINT)) AS window_start,
       make_timestamp(CAST((w_start + 30000) * 1000 AS BIGINT)) AS window_end,
       CAST(len(uids) AS INTEGER) AS n_accounts, uids, item_ids, events
FROM alert_windows
"""

COUPON_ALERT_BUILD_SQL = _with(APP_LOG_CTES, ALERT_CTES) + "SELECT * FROM alerts"

ALERT_DAILY_SUMMARY_SQL = _with(APP_LOG_CTES, ALERT_CTES) + """
SELECT dt, count(*) AS alerts, count(DISTINCT mid) AS devices,
       (SELECT count(DISTINCT u) FROM (SELECT unnest(a2.uids) AS u FROM alerts a2 WHERE a2.dt = a.dt)) AS accounts,
       (SELECT count(DISTINCT i) FROM (SELECT unnest(a3.item_ids) AS i FROM alerts a3 WHERE a3.dt = a.dt)) AS items
FROM alerts a GROUP BY dt
"""

ALERT_REPEAT_DEVICES_SQL = _with(APP_LOG_CTES, ALERT_CTES) + """
SELECT mid, CAST(count(DISTINCT dt) AS INTEGER) AS alert_days, count(*) AS alerts, min(ts) AS first_alert_ts,
       max(ts) AS last_alert_ts,
       (SELECT count(DISTINCT u) FROM (SELECT unnest(a2.uids) AS u FROM alerts a2 WHERE a2.mid = a.mid)) AS accounts
FROM alerts a GROUP BY mid HAVING count(DISTINCT dt) >= 2
"""

ABUSE_RULE_EVALUATION_SQL = _with(APP_LOG_CTES, ALERT_CTES) + """
, labels AS (
    SELECT mid, arg_max(is_abuse, (reviewed_at, review_id)) AS is_abuse FROM device_reviews GROUP BY mid
),
scored AS (
    SELECT l.is_abuse, l.mid IN (SELECT mid FROM alerts) AS predicted FROM labels l
)
SELECT count(*) AS reviewed,
       count(*) FILTER (WHERE is_abuse AND predicted) AS true_pos,
       count(*) FILTER (WHERE NOT is_abuse AND predicted) AS false_pos,
       count(*) FILTER (WHERE is_abuse AND NOT predicted) AS false_neg,
       count(*) FILTER (WHERE NOT is_abuse AND NOT predicted) AS true_neg,
       CASE WHEN count(*) FILTER (WHERE predicted) > 0
            THEN count(*) FILTER (WHERE is_abuse AND predicted) / count(*) FILTER (WHERE predicted) END AS precision,
       CASE WHEN count(*) FILTER (WHERE is_abuse) > 0
            THEN count(*) FILTER (WHERE is_abuse AND predicted) / count(*) FILTER (WHERE is_abuse) END AS recall
FROM scored
"""

COUPON_ABUSE_SESSIONS_SQL = _with(APP_LOG_CTES) + """
SELECT mid, min(ts) AS burst_start, max(ts) AS burst_end,
       list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))) AS uids,
       count(*) FILTER (WHERE evid = 'coupon') AS claims
FROM (
    SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 30000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY mid ORDER BY ts, line_id ROWS UNBOUNDED PRECEDING) AS burst_no
    FROM (SELECT *, lag(ts) OVER (PARTITION BY mid ORDER BY ts, line_id) AS prev_ts
          FROM event_logs WHERE evid IS NOT NULL)
)
GROUP BY mid, burst_no
HAVING count(DISTINCT uid) FILTER (WHERE evid = 'coupon') >= 3 AND count(*) FILTER (WHERE evid = 'clickItem') = 0
"""

# -- change feed, orders, users ----------------------------------------------

CDC_SPLIT_SQL = _with(CDC_CTES) + """
SELECT seq, row_pos, topic, arrival_time,
       map_from_entries(list_transform(
           list_filter(list_transform(cols, lambda x, i: {'k': x.name, 'v': x.value, 'i': i}),
                       lambda e: e.k IS NOT NULL
                                 AND NOT list_contains(list_transform(cols[e.i + 1:], lambda y: y.name), e.k)),
           lambda e: {'key': e.k, 'value': e.v})) AS after
FROM routed_rows
"""

CDC_ENTRY_AUDIT_SQL = """
WITH per_seq AS (
    SELECT seq, database, table_name, entry_type, event_type, count(*) AS copies, max(len(rows)) AS n_rows
    FROM cdc_entries GROUP BY ALL
)
SELECT database, table_name, entry_type, event_type, count(*) AS entries,
       CAST(sum(COALESCE(n_rows, 0)) AS BIGINT) AS changed_rows,
       COALESCE(database = 'shopdb' AND entry_type = 'ROWDATA' AND (
           (table_name = 'order_info' AND event_type = 'INSERT')
           OR (table_name = 'order_detail' AND event_type = 'INSERT')
           OR (table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE'))), FALSE) AS routed,
       count(*) FILTER (WHERE copies > 1) AS replayed_entries
FROM per_seq GROUP BY database, table_name, entry_type, event_type
"""

ORDER_ROWS_SQL = _with(CDC_CTES) + "SELECT * FROM order_rows"
ORDER_LINE_ROWS_SQL = _with(CDC_CTES) + "SELECT * FROM line_rows"
ORDER_TABLE_BUILD_SQL = _with(CDC_CTES) + "SELECT * FROM order_table"

GMV_DAILY_SERIES_SQL = _with(CDC_CTES) + """
SELECT create_date, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS gmv,
       count(*) FILTER (WHERE total_amount IS NULL) AS orders_without_amount
FROM order_table GROUP BY create_date
"""

GMV_BY_PROVINCE_DAILY_SQL = _with(CDC_CTES) + """
SELECT create_date, province_id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS gmv,
       count(DISTINCT user_id) AS buyers
FROM order_table GROUP BY create_date, province_id
"""

ORDER_STATUS_DAILY_SQL = _with(CDC_CTES) + """
SELECT create_date, order_status, payment_way, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS gmv
FROM order_table GROUP BY create_date, order_status, payment_way
"""

REPEAT_BUYER_DAILY_SQL = _with(CDC_CTES) + """
SELECT create_date, count(*) AS buyers, count(*) FILTER (WHERE is_repeat) AS repeat_buyers,
       count(*) FILTER (WHERE NOT is_repeat) AS new_buyers
FROM (
    SELECT user_id, create_date, create_date > min(create_date) OVER (PARTITION BY user_id) AS is_repeat
    FROM (SELECT DISTINCT user_id, create_date FROM order_table WHERE user_id IS NOT NULL)
)
GROUP BY create_date
"""

USER_PURCHASE_SUMMARY_SQL = _with(CDC_CTES) + """
SELECT o.user_id, count(*) AS orders, CAST(sum(o.total_amount) AS DECIMAL(38,2)) AS gmv,
       min(strptime(o.create_time, '%Y-%m-%d %H:%M:%S')) AS first_order,
       max(strptime(o.create_time, '%Y-%m-%d %H:%M:%S')) AS last_order,
       CAST(count(DISTINCT o.create_date) AS INTEGER) AS active_days,
       o.user_id IN (SELECT id FROM user_dim) AS known_user
FROM order_table o WHERE o.user_id IS NOT NULL GROUP BY o.user_id
"""

ORDER_AMOUNT_CHECK_SQL = _with(CDC_CTES) + """
SELECT order_id, lines, line_total, total_amount, CAST(total_amount - line_total AS DECIMAL(38,2)) AS diff,
       (total_amount - line_total) = 0 AS matches
FROM (
    SELECT l.order_id, count(*) AS lines,
           CASE WHEN count(*) FILTER (WHERE l.order_price IS NULL OR l.sku_num IS NULL) = 0
                THEN CAST(sum(l.order_price * l.sku_num) AS DECIMAL(38,2)) END AS line_total,
           any_value(o.total_amount) AS total_amount
    FROM line_rows l JOIN order_rows o ON l.order_id = o.id
    GROUP BY l.order_id
)
"""

ORDER_LINE_PAIRING_SQL = _with(CDC_CTES) + """
SELECT COALESCE(o.id, l.order_id) AS order_id, o.id IS NOT NULL AS has_order, COALESCE(l.n_lines, 0) AS n_lines,
       CASE WHEN o.id IS NOT NULL AND COALESCE(l.n_lines, 0) > 0 THEN 'matched'
            WHEN o.id IS NOT NULL THEN 'order_only' ELSE 'line_only' END AS match_status
FROM (SELECT id FROM order_rows) o
FULL OUTER JOIN (SELECT order_id, count(DISTINCT id) AS n_lines FROM line_rows WHERE order_id IS NOT NULL GROUP BY order_id) l
ON o.id = l.order_id
"""

LINE_ARRIVAL_DELAY_SQL = _with(CDC_CTES) + """
SELECT bucket, count(*) AS lines, max(abs(delay_s)) AS max_abs_delay_s
FROM (
    SELECT (epoch_us(l.arrival_time) - epoch_us(o.arrival_time)) / 1000000.0 AS delay_s,
           CASE WHEN o.id IS NULL THEN 'no_order'
                WHEN (epoch_us(l.arrival_time) - epoch_us(o.arrival_time)) < -100000000 THEN 'early'
                WHEN (epoch_us(l.arrival_time) - epoch_us(o.arrival_time)) > 100000000 THEN 'late'
                ELSE 'within' END AS bucket
    FROM line_rows l LEFT JOIN order_rows o ON l.order_id = o.id
)
GROUP BY bucket
"""

_SKU_DAILY = """
sku_daily AS (
    SELECT o.create_date, l.sku_id, min(l.sku_name) AS sku_name, count(*) AS lines,
           CAST(sum(l.sku_num) AS BIGINT) AS units,
           CAST(sum(l.order_price * l.sku_num) AS DECIMAL(38,2)) AS revenue,
           count(DISTINCT l.order_id) AS orders
    FROM line_rows l JOIN order_rows o ON l.order_id = o.id
    GROUP BY o.create_date, l.sku_id
)
"""

SKU_SALES_DAILY_SQL = _with(CDC_CTES, _SKU_DAILY) + "SELECT * FROM sku_daily"

TOP_SKUS_BY_REVENUE_SQL = _with(CDC_CTES, _SKU_DAILY) + """
SELECT create_date, CAST(rank AS INTEGER) AS rank, sku_id, sku_name, revenue, units FROM (
    SELECT *, row_number() OVER (PARTITION BY create_date ORDER BY revenue DESC NULLS LAST, sku_id) AS rank
    FROM sku_daily
) WHERE rank <= 10
"""

USER_DIMENSION_BUILD_SQL = _with(CDC_CTES) + "SELECT * FROM user_dim"

USER_DIMENSION_HISTORY_SQL = _with(CDC_CTES) + """
SELECT id, seq, row_pos, login_name, user_level, birthday, gender,
       lead(seq) OVER (PARTITION BY id ORDER BY seq, row_pos) AS next_seq,
       lead(seq) OVER (PARTITION BY id ORDER BY seq, row_pos) IS NULL AS is_current
FROM (SELECT DISTINCT * FROM user_changes WHERE id IS NOT NULL)
"""

SALE_DETAIL_BUILD_SQL = _with(CDC_CTES, SALE_CTES) + "SELECT * FROM sale_detail"
SALE_DETAIL_BACKFILL_SQL = _with(CDC_CTES, BACKFILL_CTES) + "SELECT * FROM sale_detail"

SALES_BY_AGE_GENDER_SQL = _with(CDC_CTES, SALE_CTES) + """
SELECT dt, CASE WHEN user_age < 25 THEN '25岁以下' WHEN user_age < 30 THEN '25-30岁' ELSE '30岁以上' END AS age_band,
       user_gender, count(*) AS lines, CAST(sum(sku_price) AS DECIMAL(38,2)) AS amount
FROM sale_detail GROUP BY ALL
"""

SALES_BY_USER_LEVEL_SQL = _with(CDC_CTES, SALE_CTES) + """
SELECT dt, user_level, count(*) AS lines, count(DISTINCT user_id) AS buyers, CAST(sum(sku_price) AS DECIMAL(38,2)) AS amount
FROM sale_detail GROUP BY dt, user_level
"""

# -- reports ------------------------------------------------------------------

DAILY_TOTALS_SQL = _with(APP_LOG_CTES, CDC_CTES) + """
SELECT 'dau' AS id, '日活跃数' AS name, CAST(count(*) AS DOUBLE) AS value FROM dau WHERE log_date = DATE '2026-03-05'
UNION ALL
SELECT 'new_mid', '新增设备', CAST(count(*) AS DOUBLE) FROM first_seen WHERE first_date = DATE '2026-03-05'
UNION ALL
SELECT 'order_amount', '订单总额', CAST(sum(total_amount) AS DOUBLE) FROM order_table WHERE create_date = DATE '2026-03-05'
"""


def _hourly_sql(source: str, date_col: str, hour_col: str, value: str) -> str:
    return f"""
, hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM (SELECT unnest(range(0, 24)) AS h)),
per_hour AS (
    SELECT {hour_col} AS hour, {date_col} AS d, {value} AS v FROM {source}
    WHERE {date_col} IN (DATE '2026-03-05', DATE '2026-03-04') GROUP BY 1, 2
)
SELECT hours.hour,
       COALESCE((SELECT CAST(v AS DOUBLE) FROM per_hour p WHERE p.hour = hours.hour AND p.d = DATE '2026-03-05'), 0.0) AS today,
       COALESCE((SELECT CAST(v AS DOUBLE) FROM per_hour p WHERE p.hour = hours.hour AND p.d = DATE '2026-03-04'), 0.0) AS yesterday
FROM hours
"""


HOURLY_DAU_COMPARISON_SQL = _with(APP_LOG_CTES) + _hourly_sql("dau", "log_date", "log_hour", "count(*)")
HOURLY_NEW_DEVICE_COMPARISON_SQL = _with(APP_LOG_CTES) + _hourly_sql("first_seen", "first_date", "first_hour", "count(*)")
HOURLY_GMV_COMPARISON_SQL = _with(CDC_CTES) + _hourly_sql(
    "order_table", "create_date", "create_hour", "CAST(sum(total_amount) AS DECIMAL(38,2))"
)

HOURLY_SERIES_MAP_SQL = _with(APP_LOG_CTES, CDC_CTES) + """
SELECT metric, day, map_from_entries(list({'key': hour, 'value': value} ORDER BY hour)) AS series
FROM (
    SELECT 'dau' AS metric, log_date AS day, log_hour AS hour, CAST(count(*) AS DOUBLE) AS value FROM dau GROUP BY 2, 3
    UNION ALL
    SELECT 'new_mid', first_date, first_hour, CAST(count(*) AS DOUBLE) FROM first_seen GROUP BY 2, 3
    UNION ALL
    SELECT 'order_amount', create_date, create_hour, CAST(sum(total_amount) AS DOUBLE) FROM order_table GROUP BY 2, 3
)
GROUP BY metric, day
"""

# -- search -------------------------------------------------------------------

_SEARCH_HITS = f"""
hits AS (
    SELECT * FROM sale_detail
    WHERE dt = DATE '2026-03-05'
      AND len(regexp_extract_all(lower('耳机'), '{DUCKDB_TOKEN_PATTERN}')) > 0
      AND list_has_all(regexp_extract_all(lower(sku_name), '{DUCKDB_TOKEN_PATTERN}'),
                       regexp_extract_all(lower('耳机'), '{DUCKDB_TOKEN_PATTERN}'))
)
"""

SALE_SEARCH_SQL = _with(CDC_CTES, SALE_CTES, _SEARCH_HITS) + """
SELECT *, regexp_extract_all(lower(sku_name), '""" + DUCKDB_TOKEN_PATTERN + """') AS name_tokens FROM hits
"""

HIT_AGE_COUNTS_SQL = _with(CDC_CTES, SALE_CTES, _SEARCH_HITS) + """
SELECT user_age, count(*) AS lines FROM hits GROUP BY user_age ORDER BY lines DESC, user_age LIMIT 100
"""

HIT_GENDER_COUNTS_SQL = _with(CDC_CTES, SALE_CTES, _SEARCH_HITS) + """
SELECT user_gender, count(*) AS lines FROM hits WHERE user_gender IS NOT NULL
GROUP BY user_gender ORDER BY lines DESC, user_gender LIMIT 3
"""

SEARCH_REQUEST_BATCH_SQL = _with(CDC_CTES, SALE_CTES) + f"""
, req AS (
    SELECT request_id, page_no, page_size,
           CASE WHEN regexp_full_match(query_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(query_date AS DATE) END AS q_date,
           COALESCE(regexp_extract_all(lower(keyword), '{DUCKDB_TOKEN_PATTERN}'), []) AS q_tokens
    FROM search_requests
),
named AS (
    SELECT dt, user_age, user_gender, regexp_extract_all(lower(sku_name), '{DUCKDB_TOKEN_PATTERN}') AS name_tokens
    FROM sale_detail
),
counts AS (
    SELECT r.request_id, count(n.dt) AS total,
           count(*) FILTER (WHERE n.user_age < 25) AS u25,
           count(*) FILTER (WHERE n.user_age >= 25 AND n.user_age < 30) AS a25,
           count(*) FILTER (WHERE n.user_gender = 'F') AS f
    FROM req r LEFT JOIN named n
      ON n.dt = r.q_date AND len(r.q_tokens) > 0 AND list_has_all(n.name_tokens, r.q_tokens)
    GROUP BY r.request_id
),
shares AS (
    SELECT c.*,
           CASE WHEN total > 0 THEN floor(u25 * 1000.0 / total + 0.5) / 10.0 ELSE 0.0 END AS under_25,
           CASE WHEN total > 0 THEN floor(a25 * 1000.0 / total + 0.5) / 10.0 ELSE 0.0 END AS age_25_29,
           CASE WHEN total > 0 THEN floor(f * 1000.0 / total + 0.5) / 10.0 ELSE 0.0 END AS female
    FROM counts c
)
SELECT s.request_id, s.total, s.under_25, s.age_25_29,
       floor((100.0 - s.under_25 - s.age_25_29) * 10.0 + 0.5) / 10.0 AS age_30_plus,
       s.female, floor((100.0 - s.female) * 10.0 + 0.5) / 10.0 AS male,
       CAST(CASE WHEN r.page_no IS NULL OR r.page_size IS NULL OR r.page_no < 1 OR r.page_size < 1 THEN 0
                 ELSE greatest(0, least(r.page_size, s.total - (CAST(r.page_no AS BIGINT) - 1) * r.page_size)) END AS INTEGER)
           AS page_rows
FROM shares s JOIN req r USING (request_id)
"""

SEARCH_TERM_REPORT_SQL = f"""
WITH answers AS ({SEARCH_REQUEST_BATCH_SQL}),
asked AS (
    SELECT request_id,
           COALESCE(array_to_string(list_sort(list_distinct(regexp_extract_all(lower(keyword), '{DUCKDB_TOKEN_PATTERN}'))), ' '), '') AS terms,
           CASE WHEN regexp_full_match(query_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(query_date AS DATE) END AS day
    FROM search_requests
)
SELECT terms, count(*) AS searches, count(*) FILTER (WHERE total = 0) AS no_hit_searches,
       count(DISTINCT day) AS days, CAST(sum(total) AS BIGINT) AS hits
FROM asked JOIN answers USING (request_id) GROUP BY terms
"""

SEARCH_BEST_MATCHES_SQL = _with(CDC_CTES, SALE_CTES) + f"""
, req AS (
    SELECT request_id, list_distinct(regexp_extract_all(lower(keyword), '{DUCKDB_TOKEN_PATTERN}')) AS q_tokens,
           CASE WHEN regexp_full_match(query_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(query_date AS DATE) END AS dt
    FROM search_requests
),
named AS (
    SELECT dt, order_detail_id, sku_name, regexp_extract_all(lower(sku_name), '{DUCKDB_TOKEN_PATTERN}') AS words
    FROM sale_detail WHERE len(regexp_extract_all(lower(sku_name), '{DUCKDB_TOKEN_PATTERN}')) > 0
),
days AS (SELECT dt, count(*) AS total, avg(len(words)) AS mean FROM named GROUP BY dt),
words AS (
    SELECT dt, order_detail_id, word, count(*) AS f
    FROM (SELECT dt, order_detail_id, unnest(words) AS word FROM named) GROUP BY ALL
),
held AS (SELECT dt, word, count(*) AS n FROM words GROUP BY ALL),
terms AS (
    SELECT r.request_id, w.dt, w.order_detail_id,
           ln(1 + (d.total - h.n + 0.5) / (h.n + 0.5)) * 2.2 * w.f / (w.f + 1.2 * (0.25 + 0.75 * len(l.words) / d.mean)) AS gain
    FROM (SELECT request_id, dt, q_tokens, unnest(q_tokens) AS word FROM req) r
    JOIN words w USING (dt, word) JOIN held h USING (dt, word) JOIN days d USING (dt)
    JOIN named l ON l.order_detail_id = w.order_detail_id AND list_has_all(l.words, r.q_tokens)
),
scored AS (SELECT request_id, order_detail_id, round(sum(gain), 9) AS score FROM terms GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, order_detail_id) AS rank FROM scored)
SELECT request_id, CAST(rank AS INTEGER) AS rank, order_detail_id, sku_name, score
FROM ranked JOIN named USING (order_detail_id) WHERE rank <= 10
"""

DASHBOARD_RESPONSES_SQL = _with(APP_LOG_CTES, CDC_CTES) + """
, figures AS (
    SELECT 'dau' AS id, log_date AS day, log_hour AS hour, CAST(count(*) AS VARCHAR) AS value, CAST(count(*) AS DECIMAL(38,2)) AS n FROM dau GROUP BY 2, 3
    UNION ALL
    SELECT 'new_mid', first_date, first_hour, CAST(count(*) AS VARCHAR), count(*) FROM first_seen GROUP BY 2, 3
    UNION ALL
    SELECT 'order_amount', create_date, create_hour, CAST(sum(total_amount) AS VARCHAR), sum(total_amount) FROM order_table GROUP BY 2, 3
),
series AS (
    SELECT id, day, sum(n) AS total,
           '{' || COALESCE(string_agg('"' || hour || '":' || value, ',' ORDER BY hour) FILTER (WHERE value IS NOT NULL), '') || '}' AS hours
    FROM figures GROUP BY 1, 2
),
grid AS (
    SELECT day, m.* FROM (SELECT DISTINCT day FROM figures WHERE id <> 'new_mid'),
         (VALUES (1, 'dau', '日活跃数'), (2, 'new_mid', '新增设备'), (3, 'order_amount', '订单总额')) m(place, id, name)
),
answers AS (
    SELECT g.*, t.hours AS today, y.hours AS yesterday,
           CASE WHEN g.id = 'order_amount' THEN CAST(t.total AS VARCHAR) ELSE CAST(CAST(COALESCE(t.total, 0) AS BIGINT) AS VARCHAR) END AS total
    FROM grid g LEFT JOIN series t ON t.id = g.id AND t.day = g.day LEFT JOIN series y ON y.id = g.id AND y.day = g.day - 1
)
SELECT 'realtime-hours' AS path, id, day, '{"today":' || COALESCE(today, '{}') || ',"yesterday":' || COALESCE(yesterday, '{}') || '}' AS response
FROM answers
UNION ALL
SELECT 'realtime-total', '', day,
       '[' || string_agg('{"id":"' || id || '","name":"' || name || '"' || COALESCE(',"value":' || total, '') || '}', ',' ORDER BY place) || ']'
FROM answers GROUP BY day
"""

# -- orders and app use ---------------------------------------------------------

ORDER_LIFECYCLE_SQL = f"""
WITH entries AS (
    SELECT seq, any_value(arrival_time) AS arrival_time, any_value(rows) AS rows FROM cdc_entries
    WHERE database = 'shopdb' AND entry_type = 'ROWDATA' AND table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE')
    GROUP BY seq
),
changed AS (
    SELECT seq, timezone('UTC', arrival_time) AS arrival_time, generate_subscripts(rows, 1) AS row_pos, unnest(rows).after_columns AS cols
    FROM entries
),
versions AS (
    SELECT seq, row_pos, arrival_time, {_after("id")} AS id, {_after("order_status")} AS status, {_after("user_id")} AS user_id,
           {_after("create_time")} AS create_time, {_after("total_amount")} AS amount
    FROM changed
),
numbered AS (
    SELECT *, row_number() OVER w AS n, count(*) OVER (PARTITION BY id) AS versions, lag(status) OVER w AS previous
    FROM versions WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY seq, row_pos)
)
SELECT l.id, l.user_id, l.create_time, l.versions, f.status AS first_status, l.status AS current_status,
       (SELECT count(*) FROM numbered c WHERE c.id = l.id AND c.n > 1 AND c.status IS DISTINCT FROM c.previous) AS status_changes,
       TRY_CAST(trim(l.amount) AS DECIMAL(18,2)) AS total_amount, f.arrival_time AS first_arrival, l.arrival_time AS last_arrival
FROM numbered l JOIN numbered f ON l.id = f.id AND f.n = 1 WHERE l.n = l.versions
"""

ITEMS_BOUGHT_TOGETHER_SQL = _with(CDC_CTES) + """
, baskets AS (SELECT DISTINCT order_id, sku_id FROM line_rows WHERE order_id IS NOT NULL AND sku_id IS NOT NULL),
products AS (SELECT sku_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY 1, 2
)
SELECT sku_a, sku_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM baskets) / CAST(a.n * b.n AS DOUBLE) AS lift
FROM pairs JOIN products a ON sku_a = a.sku_id JOIN products b ON sku_b = b.sku_id
"""

SALE_ATTRIBUTION_SQL = _with(APP_LOG_CTES, CDC_CTES) + """
, sold AS (
    SELECT l.id AS order_detail_id, l.order_id, o.user_id, l.sku_id,
           CAST(l.order_price * l.sku_num AS DECIMAL(38,2)) AS amount, epoch_ms(o.event_time) AS at
    FROM line_rows l JOIN order_rows o ON l.order_id = o.id
)
SELECT s.order_detail_id, s.order_id, s.user_id, s.sku_id, s.amount,
       e.line_id AS touch_line_id, e.evid AS touch_evid, e.mid AS touch_mid, e.ts AS touch_ts
FROM sold s LEFT JOIN event_logs e
  ON e.uid = s.user_id AND e.itemid = s.sku_id AND e.ts BETWEEN s.at - 7 * 86400000 AND s.at
 AND e.evid IN ('clickItem', 'addCart', 'addFavor', 'coupon')
QUALIFY row_number() OVER (PARTITION BY s.order_detail_id ORDER BY e.ts DESC NULLS LAST, e.line_id DESC) = 1
"""

PURCHASE_FUNNEL_DAILY_SQL = _with(APP_LOG_CTES, CDC_CTES) + """
, clicks AS (SELECT DISTINCT log_date, uid FROM event_logs WHERE evid = 'clickItem'),
carts AS (SELECT DISTINCT log_date, uid FROM event_logs WHERE evid = 'addCart'),
buyers AS (SELECT DISTINCT create_date AS log_date, user_id AS uid FROM order_table)
SELECT a.log_date, count(*) AS active, count(c.uid) AS clicked, count(k.uid) AS carted, count(b.uid) AS ordered
FROM (SELECT DISTINCT log_date, uid FROM all_logs WHERE uid IS NOT NULL) a
LEFT JOIN clicks c ON a.log_date = c.log_date AND a.uid = c.uid
LEFT JOIN carts k ON c.log_date = k.log_date AND c.uid = k.uid
LEFT JOIN buyers b ON k.log_date = b.log_date AND k.uid = b.uid
GROUP BY a.log_date
"""

ALERT_WINDOW_HISTORY_SQL = _with(APP_LOG_CTES) + """
, spread AS (
    SELECT mid, uid, evid, CAST((floor(ts / 5000) - k) * 5000 AS BIGINT) AS w_start
    FROM event_logs, (SELECT unnest(range(0, 6)) AS k) ks
)
SELECT mid, make_timestamp(w_start * 1000) AS window_start, make_timestamp((w_start + 30000) * 1000) AS window_end,
       count(*) AS events, count(*) FILTER (WHERE evid = 'coupon') AS claims,
       CAST(count(DISTINCT uid) FILTER (WHERE evid = 'coupon') AS INTEGER) AS n_accounts,
       count(*) FILTER (WHERE evid = 'clickItem') AS clicks,
       count(DISTINCT uid) FILTER (WHERE evid = 'coupon') >= 3 AND count(*) FILTER (WHERE evid = 'clickItem') = 0 AS alerts
FROM spread GROUP BY mid, w_start
"""

# Query name -> reference SQL, for every query with an exact answer.
REFERENCE_SQL = {
    "search_best_matches": SEARCH_BEST_MATCHES_SQL,
    "dashboard_responses": DASHBOARD_RESPONSES_SQL,
    "startup_logs": STARTUP_LOGS_SQL,
    "event_logs": EVENT_LOGS_SQL,
    "log_rejects": LOG_REJECTS_SQL,
    "late_log_report": LATE_LOG_REPORT_SQL,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT_SQL,
    "dau_build": DAU_BUILD_SQL,
    "first_start_per_hour": FIRST_START_PER_HOUR_SQL,
    "dau_daily_series": DAU_DAILY_SERIES_SQL,
    "device_retention": DEVICE_RETENTION_SQL,
    "device_activity_profile": DEVICE_ACTIVITY_PROFILE_SQL,
    "device_sessions": DEVICE_SESSIONS_SQL,
    "shared_device_accounts": SHARED_DEVICE_ACCOUNTS_SQL,
    "action_daily_counts": ACTION_DAILY_COUNTS_SQL,
    "item_click_top": ITEM_CLICK_TOP_SQL,
    "page_transition_counts": PAGE_TRANSITION_COUNTS_SQL,
    "coupon_claims_by_item": COUPON_CLAIMS_BY_ITEM_SQL,
    "startup_channel_daily": STARTUP_CHANNEL_DAILY_SQL,
    "new_devices_by_channel": NEW_DEVICES_BY_CHANNEL_SQL,
    "coupon_alert_windows": COUPON_ALERT_WINDOWS_SQL,
    "coupon_alert_build": COUPON_ALERT_BUILD_SQL,
    "alert_daily_summary": ALERT_DAILY_SUMMARY_SQL,
    "alert_repeat_devices": ALERT_REPEAT_DEVICES_SQL,
    "abuse_rule_evaluation": ABUSE_RULE_EVALUATION_SQL,
    "coupon_abuse_sessions": COUPON_ABUSE_SESSIONS_SQL,
    "cdc_split": CDC_SPLIT_SQL,
    "cdc_entry_audit": CDC_ENTRY_AUDIT_SQL,
    "order_rows": ORDER_ROWS_SQL,
    "order_line_rows": ORDER_LINE_ROWS_SQL,
    "order_table_build": ORDER_TABLE_BUILD_SQL,
    "gmv_daily_series": GMV_DAILY_SERIES_SQL,
    "gmv_by_province_daily": GMV_BY_PROVINCE_DAILY_SQL,
    "order_status_daily": ORDER_STATUS_DAILY_SQL,
    "repeat_buyer_daily": REPEAT_BUYER_DAILY_SQL,
    "user_purchase_summary": USER_PURCHASE_SUMMARY_SQL,
    "order_amount_check": ORDER_AMOUNT_CHECK_SQL,
    "order_line_pairing": ORDER_LINE_PAIRING_SQL,
    "line_arrival_delay": LINE_ARRIVAL_DELAY_SQL,
    "sku_sales_daily": SKU_SALES_DAILY_SQL,
    "top_skus_by_revenue": TOP_SKUS_BY_REVENUE_SQL,
    "user_dimension_build": USER_DIMENSION_BUILD_SQL,
    "user_dimension_history": USER_DIMENSION_HISTORY_SQL,
    "sale_detail_build": SALE_DETAIL_BUILD_SQL,
    "sale_detail_backfill": SALE_DETAIL_BACKFILL_SQL,
    "sales_by_age_gender": SALES_BY_AGE_GENDER_SQL,
    "sales_by_user_level": SALES_BY_USER_LEVEL_SQL,
    "daily_totals": DAILY_TOTALS_SQL,
    "hourly_dau_comparison": HOURLY_DAU_COMPARISON_SQL,
    "hourly_gmv_comparison": HOURLY_GMV_COMPARISON_SQL,
    "hourly_new_device_comparison": HOURLY_NEW_DEVICE_COMPARISON_SQL,
    "hourly_series_map": HOURLY_SERIES_MAP_SQL,
    "search_request_batch": SEARCH_REQUEST_BATCH_SQL,
    "sale_search": SALE_SEARCH_SQL,
    "hit_age_counts": HIT_AGE_COUNTS_SQL,
    "hit_gender_counts": HIT_GENDER_COUNTS_SQL,
    "search_term_report": SEARCH_TERM_REPORT_SQL,
    "order_lifecycle": ORDER_LIFECYCLE_SQL,
    "items_bought_together": ITEMS_BOUGHT_TOGETHER_SQL,
    "sale_attribution": SALE_ATTRIBUTION_SQL,
    "purchase_funnel_daily": PURCHASE_FUNNEL_DAILY_SQL,
    "alert_window_history": ALERT_WINDOW_HISTORY_SQL,
}
