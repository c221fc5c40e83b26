"""Native column expressions used by every job: text fields, numbers, log records, keys."""
from tallyflow.functions.logs import (
    ALERT_LEVELS, LOG_FIELDS, contains_any, decode_payload, escape_metric_tag, event_time,
    filter_levels, json_fields, parse_log_record, series_key, with_log_fields)
from tallyflow.functions.text import (
    date_parts, field, field_or_empty, jvm_trim, lower_text, once_if, number_or_default, parse_double,
    parse_int, parse_long, prefix, regex_literal, split_fields, strip_brackets, text_before)

__all__ = [
    "ALERT_LEVELS", "LOG_FIELDS", "contains_any", "date_parts", "decode_payload",
    "escape_metric_tag", "event_time", "field", "filter_levels", "json_fields", "field_or_empty", "jvm_trim",
    "lower_text",
    "number_or_default", "once_if", "parse_double", "parse_int", "parse_log_record", "parse_long",
    "prefix", "regex_literal", "series_key", "split_fields", "strip_brackets",
    "text_before", "with_log_fields",
]
