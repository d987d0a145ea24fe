"""Text normalisation for comparing names written in different ways.

Spark has no Unicode normalisation function, so this is the one Python helper
of the library: an Arrow-batched pandas UDF. Jobs apply it to *distinct*
names only, never to every row.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_WS_RUN = re.compile(r"\s+")


def normalise_name_text(s: str | None) -> str | None:
    """Trim, collapse white-space runs (incl. non-breaking spaces) to one
    space, NFC-normalise and case-fold."""
    if s is None:
        return None
    s = _WS_RUN.sub(" ", s).strip()
    return unicodedata.normalize("NFC", s).casefold()


def _make_series_normaliser():
    # A closure, so the function ships to Python workers by value and they
    # need not import this package.
    ws_run = re.compile(r"\s+")
    nfc = unicodedata.normalize

    def normalise(names: pd.Series) -> pd.Series:
        def one(s: str) -> str:
            return nfc("NFC", ws_run.sub(" ", s).strip()).casefold()
        return names.map(one, na_action="ignore")

    return normalise


normalise_name = F.pandas_udf(_make_series_normaliser(), StringType())
