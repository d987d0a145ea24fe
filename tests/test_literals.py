"""Decoding Python-literal text with built-in expressions, checked against
Python's own literal parser."""

from __future__ import annotations

import ast
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchflow.functions import decode_literal, literal_to_json, read_int, read_kickoff

_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), max_codepoint=0x2FFF), max_size=12)
_scalar = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6), _text)
_value = st.recursive(_scalar, lambda inner: st.one_of(
    st.lists(inner, max_size=4), st.dictionaries(_text, inner, max_size=4)), max_leaves=12)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_value, min_size=1, max_size=25))
def test_repr_round_trip(spark, values):
    texts = [repr(v) for v in values]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: r.j for r in df.select("i", literal_to_json("s").alias("j")).collect()}
    for i, v in enumerate(values):
        assert json.loads(got[i]) == v, texts[i]


def test_undecodable_and_tricky_cells(spark):
    # Made-up cells: an apostrophe in a name, a NBSP escape, broken and empty text.
    cells = [
        "[{'type': \"Keeper's Saves\", 'value': None}]",
        "[{'player': {'id': 7, 'name': 'A\\xa0B'}}]",
        "{broken", "['a', 'b", "[]", None, "{'type': 'x'}",
    ]
    df = spark.createDataFrame([(c,) for c in cells], "s string")
    out = [r.d for r in df.select(decode_literal("s", "array<struct<type:string,value:string>>")
                                  .alias("d")).collect()]
    assert out[0][0]["type"] == "Keeper's Saves" and out[0][0]["value"] is None
    assert out[2] is None and out[3] is None and out[5] is None
    assert out[4] == []
    assert out[6] is None  # a dict is not a list
    names = df.select(decode_literal("s", "array<struct<player:struct<name:string>>>").alias("d")).collect()
    assert names[1].d[0]["player"]["name"] == "A B"
    assert ast.literal_eval(cells[1])[0]["player"]["name"] == "A B"


def test_lenient_integer_reading(spark):
    df = spark.createDataFrame([(v,) for v in ["4", "4.0", "4.7", "", "x", "99999999999", " 40 ", "-3.9"]],
                               "v string")
    got = [r.i for r in df.select(read_int("v").alias("i")).collect()]
    assert got == [4, 4, 4, None, None, None, 40, -3]


def test_kickoff_reading(spark):
    df = spark.createDataFrame([("2024-08-16T20:00:00+01:00",), ("TBD",), ("2024-08-16 20:00:00",)], "d string")
    got = [r.k for r in df.select(read_kickoff("d").alias("k")).collect()]
    assert str(got[0]) == "2024-08-16 19:00:00" and got[1] is None and got[2] is None
    assert df.select(F.count(read_kickoff("d"))).first()[0] == 1


def test_keywords_count_only_outside_strings(spark):
    texts = ["[{'type': 'None', 'value': None}]", "[{'type': \"it's: None, True\", 'value': True}]", "[{'type': 'a \"b\" c', 'value': False}]",
             "[{'type': 'a', 'value': {'b': None}}]", "[{'type': 'a', 'value': None}, 'x]", "[{\"type\": \"a\", \"value\": null}]"]
    rows = spark.createDataFrame([(t,) for t in texts], "c string").select(decode_literal("c", "array<struct<type:string,value:string>>").alias("d")).collect()
    assert [r.d and [tuple(e) for e in r.d] for r in rows] == [
        [("None", None)], [("it's: None, True", "true")], [('a "b" c', "false")], [("a", '{"b":null}')], None, [("a", None)]]
