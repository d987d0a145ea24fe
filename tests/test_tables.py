"""The three warehouse tables and their loads, on small made-up extracts."""

from __future__ import annotations

from pyspark.sql import functions as F
from matchflow.sources.staging import read_staged_csv, write_staged_csv

# Made-up staged rows in the extract format (Python literals in list cells).
STATS = [
    ("[{'type': 'Shots', 'value': 5}, {'type': 'Possession', 'value': '55%'}]", "1", "1", "Alton", "2024-08-19"),
    ("[{'type': 'Shots', 'value': 2}, {'type': 'Red Cards', 'value': None}]", "1", "2", "Brook", "2024-08-19"),
]
LINEUPS = [
    ("4-3-3", "[{'player': {'id': 101, 'name': \"K. O'Dell\", 'number': 1, 'pos': 'G'}}]",
     "[{'player': {'id': 112, 'name': 'R. Vale', 'number': 12, 'pos': 'D', 'note': None}}]",
     "1", "1", "Alton", "t1.png", "4.0", "A. Moss", "c4.png", "2024-08-19"),
    ("4-4-2", "[{'player': {'id': 201, 'name': 'J. Núñez', 'number': 9, 'pos': 'F'}}]", "[]",
     "1", "2", "Brook", "t2.png", None, None, None, "2024-08-19"),
]
STAT_COLS = "statistics string, fixture string, team_id string, team_name string, snapshot string"
LINEUP_COLS = ("formation string, start_xi string, substitutes string, fixture string, team_id string, "
               "team_name string, team_logo string, coach_id string, coach_name string, "
               "coach_photo string, snapshot string")


def test_csv_round_trip(spark, scratch):
    # Made-up cells with a comma, a quote, a newline and outer spaces.
    df = spark.createDataFrame([("a,b", 'say "hi"', "two\nlines", "  padded  ")], "a string, b string, c string, d string")
    write_staged_csv(df, f"{scratch}/x")
    back = read_staged_csv(spark, f"{scratch}/x").collect()
    assert tuple(back[0]) == ("a,b", 'say "hi"', "two\nlines", "  padded  ")
