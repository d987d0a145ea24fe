"""Column-level helpers. All are built-in Spark expressions (no Python UDFs)."""

from matchflow.functions.literals import decode_literal, literal_to_json, looks_nested
from matchflow.functions.values import (
    ISO_WITH_OFFSET,
    clean_text,
    read_int,
    read_kickoff,
    read_long,
    read_number,
    read_round,
    read_stat_decimal,
    read_stat_number,
    trim_ws,
)

__all__ = [
    "ISO_WITH_OFFSET",
    "clean_text",
    "decode_literal",
    "literal_to_json",
    "looks_nested",
    "read_int",
    "read_kickoff",
    "read_long",
    "read_number",
    "read_round",
    "read_stat_decimal",
    "read_stat_number",
    "trim_ws",
]
