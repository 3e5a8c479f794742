"""Column expressions shared by all jobs: built-in Spark functions only, no Python UDFs."""

from shopstream.functions.amounts import (
    AMOUNT,
    AMOUNT_SUM,
    exact_sum,
    percent,
    round_half_up_1,
    to_amount,
    to_count,
)
from shopstream.functions.jsonbody import (
    after_image_map,
    is_json_object,
    parse_object,
    parsed_is_object,
    parsed_object,
    plain_numbers,
    stamp_json,
)
from shopstream.functions.texts import TOKEN_PATTERN, alert_id, has_all_tokens, mask_phone, search_tokens
from shopstream.functions.times import (
    hour_of_datetime_text,
    local_date_of_ms,
    local_hour_of_ms,
    ms_to_timestamp,
    parse_iso_date,
    parse_utc_datetime,
    timestamp_to_ms,
    utc_date_of_datetime_text,
    utc_date_of_ms,
    utc_hour_of_ms,
    whole_years_365,
    with_log_time,
)

__all__ = [
    "AMOUNT",
    "AMOUNT_SUM",
    "TOKEN_PATTERN",
    "after_image_map",
    "alert_id",
    "exact_sum",
    "has_all_tokens",
    "hour_of_datetime_text",
    "is_json_object",
    "local_date_of_ms",
    "local_hour_of_ms",
    "mask_phone",
    "ms_to_timestamp",
    "parse_iso_date",
    "parse_object",
    "parse_utc_datetime",
    "parsed_is_object",
    "parsed_object",
    "percent",
    "plain_numbers",
    "round_half_up_1",
    "search_tokens",
    "stamp_json",
    "timestamp_to_ms",
    "to_amount",
    "to_count",
    "utc_date_of_datetime_text",
    "utc_date_of_ms",
    "utc_hour_of_ms",
    "whole_years_365",
    "with_log_time",
]
