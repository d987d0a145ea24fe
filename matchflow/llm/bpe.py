"""BPE encoding and decoding through a table of distinct words.

The texts of an Arrow batch are split into words, each distinct word of the
batch is encoded once, and the ids are joined back by position. Decoding joins
every id with the vocabulary's piece. No row leaves its task, so the work is
spread as the input is, a lost executor costs only its own tasks, and memory is
bounded by one Arrow batch.

The tokenizer must treat words on their own: its pre-tokenizer drops white
space and it has no decoder (pieces are joined by one space). ``Vocabulary``
refuses others.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchflow.llm.words import as_array, in_small_parts, word_table
from matchflow.sources.tables import load_table

#: Words of only these characters are their own canonical form, so that they need no normaliser.
PLAIN = r"^[\x21-\x7eÀ-ſ]*\z"
TOKENIZER_FILE = "word_bpe_49k.json"
#: Bytes of text that are encoded at a time; their words and tokens take many times as much memory.
PART_BYTES = 4 << 20


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default the word tokenizer in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


class Vocabulary:
    """A word-wise BPE tokenizer: ids of distinct words and pieces of ids."""

    def __init__(self, content: str):
        spec = json.loads(content)
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if spec["decoder"] or not steps or steps[0]["type"] != "Split" or steps[0]["behavior"] != "Removed":
            raise ValueError("the tokenizer must split at white space, drop it, and have no decoder")
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.units = regex.compile(steps[0]["pattern"]["Regex"] + r"|\n")
        #: Added tokens, which stand for themselves wherever a text has them; without any, a pattern that no word fits.
        self.special = "|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"\s"
        #: Byte-level spelling of each plain character, as the tokenizer itself gives it.
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
        plain = [chr(i) for i in (*range(0x21, 0x7F), *range(0xC0, 0x180))] + ["̇"]
        self.spelling = str.maketrans({c: "".join(part for part, _ in spell(c)) for c in plain})
        by_id = {i: piece for piece, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.pieces = pa.array([by_id.get(i, "") for i in range(max(by_id) + 1)], pa.string())

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Ids of each distinct word. Plain words share a second table, of their letter runs and signs."""
        listed = words.to_pylist()
        plain = pc.and_not(pc.match_substring_regex(words, PLAIN), pc.match_substring_regex(words, self.special))
        own = np.flatnonzero(~plain.to_numpy(zero_copy_only=False)).tolist()
        ids: dict[int, list[int]] = dict(zip(own, (e.ids for e in self.tokenizer.encode_batch_fast(
            [listed[i] for i in own], add_special_tokens=False))))
        for i in own:
            listed[i] = ""
        units = pa.array(self.units.findall("\n".join(listed).lower()), pa.string()).dictionary_encode()
        spelled = " ".join(units.dictionary.to_pylist()).translate(self.spelling).split(" ") if len(units) else []
        tokenize = self.tokenizer.model.tokenize
        tokens = [() if u == "\n" else tokenize(u) for u in spelled]
        bounds = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
        flat = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), np.int32, bounds[-1])
        table = pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))
        codes = units.indices.to_numpy(zero_copy_only=False)
        breaks = np.flatnonzero(codes == (spelled.index("\n") if "\n" in spelled else -1))
        found = table.take(units.indices)
        ends = found.offsets.to_numpy()
        bounds = np.concatenate([[0], ends[breaks], [ends[-1]]]) if len(listed) else np.zeros(1)
        plain = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), found.flatten())
        if not own:
            return plain
        other = pa.array(list(ids.values()), pa.list_(pa.int32()))
        where = np.arange(len(listed))
        where[own] = len(listed) + np.arange(len(own))
        return pa.concat_arrays([plain, other]).take(pa.array(where))

    def encode(self, texts) -> pa.ListArray:
        """Ids of each text."""
        table = word_table(texts)
        found = self.encode_words(table.words).take(pa.array(table.codes))
        return pa.ListArray.from_arrays(pa.array(found.offsets.to_numpy()[table.starts]), found.flatten())

    def decode(self, ids) -> pa.StringArray:
        """Pieces of each id list, joined by one space; an id outside the vocabulary has no piece."""
        ids = pc.fill_null(as_array(ids).cast(pa.list_(pa.int32())), pa.scalar([], pa.list_(pa.int32())))
        flat = ids.flatten()
        known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self.pieces)))
        pieces = self.pieces.take(pc.if_else(pc.fill_null(known, False), flat, pa.scalar(None, pa.int32())))
        starts = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts), pc.fill_null(pieces, "")), " ")


@lru_cache(maxsize=2)
def vocabulary(content: str) -> Vocabulary:
    return Vocabulary(content)


def encode(text: Column, content: str) -> Column:
    """Token ids (array of int) of a text column; a null or empty text has none."""

    def ids(texts: pa.Array) -> pa.Array:
        return in_small_parts(vocabulary(content).encode, texts, PART_BYTES)

    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: Column, content: str) -> Column:
    """Text of a column of id arrays; null or no ids give an empty text."""

    def texts(column: pa.Array) -> pa.Array:
        return vocabulary(content).decode(column)

    return F.arrow_udf(texts, "string")(ids)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every whole text of ``documents``.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one
    space) and decoded_sha256 (of the decoded text). Every row gives a row,
    repeated ones too; a null text counts as empty.
    """
    content = tokenizer_json(tokenizer)
    coded = (load_table(spark, data_dir, "documents").select("doc_id", "text")
             .select("doc_id", encode(F.col("text"), content).alias("ids")))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), content), 256).alias("decoded_sha256"))


def encode_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: the token ids of every document, with doc_id, lang and source."""
    return docs.withColumn("ids", encode(F.col("text"), tokenizer_json())).select("doc_id", "lang", "source", "ids")
