"""Jobs against DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from matchflow.plans import reshaping
from tests.compare import duckdb_rows, same_rows


def test_sql_over_aliases_matches_duckdb(spark, mid_dir):
    sql = reshaping.SNAPSHOT_VOLUME_SQL.format(
        fixtures="staged_fixtures", statistics="staged_statistics", lineups="staged_lineups")
    ok, why = same_rows(reshaping.snapshot_volume(spark, mid_dir).collect(), duckdb_rows(mid_dir, sql))
    assert ok, why
