"""Generic nested-data operators. They know nothing about football.

All of them are driven by the **schema**, which Spark knows at plan time, so
flattening a table is a chain of projections and generators: no per-row type
inspection and no repeated scans. Only :func:`decode_nested_columns` has to
look at the data, to infer a type for literal-encoded text; it does so with
one aggregate over all columns at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from matchflow.functions.literals import literal_to_json, looks_nested
from matchflow.operators.relational import quote


# --------------------------------------------------------------------------- flatten objects

def _leaves(dtype: DataType, path: tuple[str, ...]) -> list[tuple[str, ...]]:
    if isinstance(dtype, StructType):
        out: list[tuple[str, ...]] = []
        for f in dtype.fields:
            out.extend(_leaves(f.dataType, path + (f.name,)))
        return out
    return [path]


def _path_col(path: Sequence[str]) -> Column:
    c = F.col(quote(path[0]))
    for p in path[1:]:
        c = c.getField(p)
    return c


def normalize_records(df: DataFrame, sep: str = "_") -> DataFrame:
    """Flatten structs at any depth into columns named by their path joined
    with ``sep``; lists stay whole and the row count is unchanged."""
    cols = []
    for f in df.schema.fields:
        for path in _leaves(f.dataType, (f.name,)):
            cols.append(_path_col(path).alias(sep.join(path)))
    return df.select(*cols)


def _check_new_names(existing: Iterable[str], new: Iterable[str]) -> None:
    seen = {c.lower() for c in existing}
    for n in new:
        if n.lower() in seen:
            raise ValueError(f"column {n!r} already exists; cannot expand into it")
        seen.add(n.lower())


def expand_struct(df: DataFrame, column: str, sep: str = "_") -> DataFrame:
    """Replace struct ``column`` by one ``<column><sep><field>`` column per field,
    placed after all other columns. A null struct gives nulls. A generated name
    that already exists (ignoring case) raises an error naming it."""
    dtype = df.schema[column].dataType
    if not isinstance(dtype, StructType):
        raise TypeError(f"{column!r} is not a struct column")
    others = [c for c in df.columns if c != column]
    new = [f"{column}{sep}{f.name}" for f in dtype.fields]
    _check_new_names(others, new)
    return df.select(*[F.col(quote(c)) for c in others],
                     *[F.col(quote(column)).getField(f.name).alias(n)
                       for f, n in zip(dtype.fields, new)])


def explode_keep_empty(df: DataFrame, column: str) -> DataFrame:
    """One row per list element, in place of the list; a null or empty list
    keeps one row with a null element (``explode_outer``)."""
    return df.select(*[F.explode_outer(quote(c)).alias(c) if c == column else F.col(quote(c))
                       for c in df.columns])


def explode_records(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """One row per list element with the other columns repeated; an empty or
    null list drops the row (``explode``)."""
    return df.select(*[F.explode(quote(c)).alias(alias or c) if c == column else F.col(quote(c))
                       for c in df.columns])


def unpivot_entries(df: DataFrame, column: str, keep: Sequence[str],
                    key_field: str = "type", value_field: str = "value",
                    key_name: str = "stat_type", value_name: str = "stat_value",
                    limit: int | None = 8) -> DataFrame:
    """Turn the first ``limit`` entries of a ``[{type, value}]`` list into
    ``(key, value)`` rows (all entries with ``limit=None``); entries whose key
    is null are dropped after the slice."""
    entries = F.col(quote(column))
    if limit is not None:
        entries = F.slice(entries, 1, limit)
    kept = F.filter(entries, lambda e: e[key_field].isNotNull())
    return df.select(*[F.col(quote(k)) for k in keep],
                     F.inline(F.transform(kept, lambda e: F.struct(
                         e[key_field].alias(key_name), e[value_field].alias(value_name)))))


def is_nested(dtype: DataType) -> bool:
    return isinstance(dtype, (StructType, ArrayType, MapType))


def unnest_all(df: DataFrame, columns: Sequence[str] | None = None, sep: str = "_") -> DataFrame:
    """Expand every struct and explode every list (keeping empty lists as one
    null row) until nothing nested remains.

    Sibling lists are exploded one after another, so their elements multiply,
    as a full flatten must. ``columns`` restricts the work to those columns and
    the columns they expand into, which lets callers avoid such products.
    """
    todo = set(columns) if columns is not None else None
    while True:
        target = None
        for f in df.schema.fields:
            if is_nested(f.dataType) and (todo is None or f.name in todo):
                target = f
                break
        if target is None:
            return df
        if isinstance(target.dataType, StructType):
            df = expand_struct(df, target.name, sep)
            if todo is not None:
                todo |= {f"{target.name}{sep}{x.name}" for x in target.dataType.fields}
        elif isinstance(target.dataType, MapType):
            df = df.withColumn(target.name, F.map_entries(quote(target.name)))
        else:
            df = explode_keep_empty(df, target.name)


# --------------------------------------------------------------------------- decode text cells

# A type word stands at the start, after "<" or after ": "; a field name is followed by ":".
_VARIANT_TYPE = re.compile(r"(^|<|: )(OBJECT(?=<)|(?:VARIANT|VOID)(?=[,>]|$))")


def variant_schema_to_ddl(schema: str) -> str:
    """Map a ``schema_of_variant_agg`` result to a ``from_json`` schema: objects
    become structs and conflicting leaves (VARIANT) become strings."""
    out = _VARIANT_TYPE.sub(lambda m: m.group(1) + ("STRUCT" if m.group(2) == "OBJECT" else "STRING"), schema)
    # Field names may need quoting: NAME: TYPE -> `NAME`: TYPE.
    return re.sub(r"(?<=[<,])\s*([^:<>,`]+?)\s*:", lambda m: f"`{m.group(1)}`:", out)


def decode_nested_columns(df: DataFrame, columns: Sequence[str] | None = None,
                          raw_suffix: str = "_raw") -> DataFrame:
    """In every text column (or ``columns``), turn cells holding Python-literal
    or JSON dicts and lists into typed nested values.

    One aggregate infers a single type per column (``schema_of_variant_agg``
    merges across all rows; dicts win over lists, conflicting leaves become
    strings). Cells that do not fit the column's type keep their text in
    ``<column>_raw``, a column added only when some cell needs it. Columns
    with no nested cell are left unchanged.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
                 and (columns is None or f.name in columns)]
    if not text_cols:
        return df
    # Parse each cell once in a projection; the aggregate then reads the results.
    probes = []
    for i, c in enumerate(text_cols):
        col = F.col(quote(c))
        probes += [F.try_parse_json(F.when(looks_nested(col), literal_to_json(col))).alias(f"p{i}"),
                   F.ltrim(col).startswith("{").alias(f"isobj{i}"),
                   F.ltrim(col).startswith("[").alias(f"isarr{i}"),
                   col.isNotNull().alias(f"nn{i}")]
    probed = df.select(*probes)
    aggs = []
    for i, _ in enumerate(text_cols):
        parsed, is_obj, is_arr = F.col(f"p{i}"), F.col(f"isobj{i}"), F.col(f"isarr{i}")
        aggs += [F.schema_of_variant_agg(F.when(is_obj, parsed)).alias(f"o{i}"),
                 F.schema_of_variant_agg(F.when(is_arr, parsed)).alias(f"a{i}"),
                 F.count_if(is_obj & parsed.isNotNull()).alias(f"no{i}"),
                 F.count_if(is_arr & parsed.isNotNull()).alias(f"na{i}"),
                 F.count_if(F.col(f"nn{i}") & parsed.isNull()).alias(f"bad{i}")]
    # One row of schema strings and counts: metadata, not data.
    meta = probed.select(*aggs).first()
    out = df
    for i, c in enumerate(text_cols):
        n_obj, n_arr = meta[f"no{i}"], meta[f"na{i}"]
        if n_obj == 0 and n_arr == 0:
            continue
        use_obj = n_obj > 0
        ddl = variant_schema_to_ddl(meta[f"o{i}"] if use_obj else meta[f"a{i}"])
        opener = "{" if use_obj else "["
        col = F.col(quote(c))
        parsed = F.try_parse_json(literal_to_json(col))
        decoded = F.when(F.ltrim(col).startswith(opener), F.try_variant_get(parsed, "$", ddl))
        misfits = meta[f"bad{i}"] + (n_arr if use_obj else 0)
        if misfits > 0:
            _check_new_names(out.columns, [c + raw_suffix])
            out = out.withColumn(c + raw_suffix, F.when(col.isNotNull() & decoded.isNull(), col))
        out = out.withColumn(c, decoded)
    return out
