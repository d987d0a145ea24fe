"""Decode text cells holding Python literals (or JSON) into typed nested values.

Upstream extracts were written by a tool that prints lists and dicts with
Python's ``repr``: single-quoted strings, ``None``/``True``/``False`` and
``\\xNN`` escapes. Spark's JSON reader accepts none of those reliably, and a
blind search-and-replace corrupts names such as ``K. O'Dell`` or text that
contains the word ``None``.

The rewrite here is done with built-in expressions only, so it stays inside
whole-stage code generation and scales with the executors:

1. split the cell into quoted strings and unquoted runs
   (``regexp_extract_all``);
2. rewrite each token (``transform``): quoted strings get JSON double quotes
   and JSON escapes, unquoted runs get JSON keywords;
3. glue the tokens back (``array_join``) and parse with ``from_json`` against
   a declared schema.

JSON input passes through unchanged. Text that is not a literal, or that
contains an escape JSON cannot express, parses to NULL ("undecodable").
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

# A single-quoted string, a double-quoted string, an unquoted run, or a stray quote.
_TOKEN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[^'"]+|['"]"""

# Escape rewrites inside a string body; (?<!\\)((?:\\\\)*) anchors on a real escape.
_ESC = r"(?<!\\)((?:\\\\)*)"
_STRING_REWRITES = (
    (_ESC + r"\\'", "$1'"),  # \'  -> '
    (_ESC + r'"', r'$1\\"'),  # bare " inside a single-quoted string -> \"
    (_ESC + r"\\x([0-9a-fA-F]{2})", r"$1\\u00$2"),  # \xNN -> \u00NN
    (_ESC + r"\\U0000([0-9a-fA-F]{4})", r"$1\\u$2"),  # \U0000NNNN -> \uNNNN
)
# A string without escapes, and what the rest of a text shows when the JSON reader cannot take it as it is.
_STRING = r"""'[^'\\]*+'|"[^"\\]*+\""""
_NOT_PLAIN = r"""['"]|:\s*\[|,\s*:\s*\{|:\s*\{\s*:\s*\{|\w(None|True|False)|(None|True|False)\w"""
# Python keywords outside strings and their JSON spelling.
_KEYWORDS = (("None", "null"), ("True", "true"), ("False", "false"))


def _rewrite_string(tok: Column) -> Column:
    body = F.substring(tok, F.lit(2), F.length(tok) - 2)
    fixed = body
    for pattern, repl in _STRING_REWRITES:
        fixed = F.regexp_replace(fixed, pattern, repl)
    # Most strings hold neither a backslash nor a double quote: skip the rewrites.
    needs = body.contains("\\") | body.contains('"')
    return F.concat(F.lit('"'), F.when(needs, fixed).otherwise(body), F.lit('"'))


def _rewrite_bare(tok: Column) -> Column:
    fixed = tok
    for word, json_word in _KEYWORDS:
        fixed = F.regexp_replace(fixed, rf"\b{word}\b", json_word)
    needs = tok.contains("None") | tok.contains("True") | tok.contains("False")
    return F.when(needs, fixed).otherwise(tok)


def _rewrite_token(tok: Column) -> Column:
    first = F.substring(tok, 1, 1)
    quoted = (first == "'") | (first == '"')
    closed = (F.length(tok) >= 2) & (F.substring(tok, -1, 1) == first)
    return (
        F.when(quoted & closed, _rewrite_string(tok))
        .when(quoted, F.lit("\u0000"))  # unterminated string: a NUL the JSON parser rejects
        .otherwise(_rewrite_bare(tok))
    )


def looks_nested(c: Column) -> Column:
    """True when the text starts with '{' or '[' after leading white space."""
    return F.ltrim(c).rlike(r"^[\[{]")


def literal_to_json(c: Column | str) -> Column:
    """Rewrite a Python-literal (or JSON) text cell as strict JSON text.

    Returns NULL for NULL input. A stray (unterminated) quote becomes a NUL
    character, so the text no longer parses. Each cell is tokenised once.
    """
    c = F.col(c) if isinstance(c, str) else c
    tokens = F.regexp_extract_all(c, F.lit(_TOKEN), 0)
    return F.array_join(F.transform(tokens, _rewrite_token), "")


def _plain_json(c: Column) -> Column:
    """The text with JSON keywords where nothing else keeps Spark's JSON reader from it, else NULL.

    The reader takes single-quoted strings as they are. So a text without backslashes needs no tokens, unless a
    string holds a keyword, a quote is left over, or a value inside an entry is itself nested and may be read as text.
    """

    def written(bare: Column) -> Column:
        plain = ~c.contains("\\") & ~bare.rlike(_NOT_PLAIN)
        out = c
        for word, json_word in _KEYWORDS:
            found = [F.length(x) - F.length(F.replace(x, F.lit(word), F.lit(""))) for x in (c, bare)]
            plain, out = plain & (found[0] == found[1]), F.replace(out, F.lit(word), F.lit(json_word))
        return F.when(plain, out)

    # as a lambda's variable, the text without its strings is made once
    return F.get(F.transform(F.array(F.regexp_replace(c, _STRING, "")), written), 0)


def decode_literal(c: Column | str, schema: DataType | str) -> Column:
    """Parse a Python-literal or JSON text cell into ``schema``; NULL if undecodable.

    A list schema only accepts text that starts with '[' and a struct schema
    only text that starts with '{' (Spark would otherwise wrap a lone dict
    into a one-element list).
    """
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(schema, str):
        is_list = schema.strip().lower().startswith("array")
    else:
        is_list = isinstance(schema, ArrayType)
    # the text must also end with the bracket: the parser ignores what follows a complete value
    opener, closer = ("[", "]") if is_list else ("{", "}")
    return F.when(
        F.ltrim(c).startswith(opener) & F.rtrim(c).endswith(closer),
        F.from_json(F.coalesce(_plain_json(c), literal_to_json(c)), schema, {"mode": "PERMISSIVE"}),
    )
