"""Column expressions. All are built from Spark's own functions and stay in the JVM."""

from riverbed.functions.json import json_is_object, json_string, parse_json_object
from riverbed.functions.text import (
    WHITESPACE,
    concat_null_text,
    java_split,
    plain_long,
    text_or_null,
)
from riverbed.functions.time import epoch_millis, load_time_stamp, parse_datetime

__all__ = [
    "WHITESPACE",
    "concat_null_text",
    "epoch_millis",
    "java_split",
    "json_is_object",
    "json_string",
    "load_time_stamp",
    "parse_datetime",
    "parse_json_object",
    "plain_long",
    "text_or_null",
]
