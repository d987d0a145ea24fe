"""Lenient readers for the text columns of staged extracts.

Staged extracts store every value as text. Integer columns with gaps are
written as float text ('2.0', '1042.0'), cells may be padded, and dates may be
placeholders such as 'TBD'. These helpers read such text without failing under
Spark's ANSI mode: anything unreadable becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for trimming: Java's \s plus the non-breaking space U+00A0.
_WS = r"[\s\x{00A0}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"

# ISO-8601 local date-time that carries an explicit UTC offset (or Z).
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space, including non-breaking spaces."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def clean_text(c: Column | str) -> Column:
    """Trimmed text; empty text becomes NULL."""
    t = trim_ws(c)
    return F.when(t != "", t)


def _decimal(c: Column | str) -> Column:
    return trim_ws(c).try_cast("decimal(38,9)")


def read_long(c: Column | str) -> Column:
    """Decimal text truncated toward zero to BIGINT ('1042.0' -> 1042); else NULL."""
    return _decimal(c).try_cast("bigint")


def read_int(c: Column | str) -> Column:
    """Decimal text truncated toward zero to INT ('563.0' -> 563); NULL beyond INT."""
    return _decimal(c).try_cast("int")


def read_number(c: Column | str) -> Column:
    """Trimmed decimal text ('1.52', '-3') to DOUBLE; else NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), t.try_cast("double"))


def read_kickoff(c: Column | str) -> Column:
    """ISO-8601 local time with offset -> UTC instant (TIMESTAMP); other text -> NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(ISO_WITH_OFFSET), t.try_cast("timestamp"))


def read_round(c: Column | str) -> Column:
    """The integer after the last '-' of a round label ('Regular Season - 12' -> 12)."""
    tail = F.regexp_extract(_col(c), r"-([^-]*)$", 1)
    return F.when(_col(c).contains("-"), trim_ws(tail).try_cast("int"))


def read_stat_number(c: Column | str) -> Column:
    """A statistic value as a number: trimmed, one trailing '%' removed ('55%' -> 55.0)."""
    t = F.regexp_replace(trim_ws(c), "%$", "")
    return F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), t.try_cast("double"))


def read_stat_decimal(c: Column | str) -> Column:
    """As :func:`read_stat_number`, but exact: DECIMAL(18,4)."""
    t = F.regexp_replace(trim_ws(c), "%$", "")
    return F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), t.try_cast("decimal(18,4)"))
