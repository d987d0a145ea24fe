"""Phrases whose words occur together more often than their parts would by chance.

Phrases are counted with weighted acyclic automata. Each task reads its texts into a count automaton: a path
from the start spells a phrase, and the weight of its last arc is how often the phrase occurs. Automata are built
and united level by level from sorted arcs, equal arcs adding their weights. They are cut by ranges of the first
word, and the parts of one range from all tasks are united into the counts of the whole corpus. The counts of a
phrase's later words lie in another range: requests travel there and are composed with its automaton.

Two sketches of fixed size say which words and adjacent pairs may reach the minimum, so that rare phrases are
mostly left out early. They never leave out a phrase that reaches it, and the final counts are exact.

Words are runs of characters other than space and tab; the characters ``. , ; : ! ?`` and the controls 10 to 13
part pieces that no phrase crosses. A-Z count as a-z, a null text as empty, a null language as ``und``. Words are
told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.llm.words import WordTable, as_array, cuts, hash_words, mix, word_table
from matchflow.sources.tables import load_table, run_dir

LONGEST = 5
MINIMUM = 100
MOST = 2_000
BREAKS = r"[.,;:!?\n\x0b\x0c\r]"
NO_LANGUAGE = "und"
#: Bits of each sketch; a fuller one lets more rare phrases through, which costs time but changes no result.
SKETCH_BITS = 1 << 26
#: Bytes of text read at once, arcs held before they are united, and words of text per range of first words.
BYTES, ARCS, RANGE_WORDS = 4 << 20, 2_000_000, 4_000_000


# ---- texts as runs of word symbols

def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, WordTable, np.ndarray]]:
    """The texts by language, a bounded number of bytes at a time: (language, words, symbol of each distinct word).

    The word ``.`` stands for a break; its symbol is 0.
    """
    for batch in batches:
        languages = pc.fill_null(as_array(batch["lang"]).cast(pa.string()), NO_LANGUAGE)
        for language in pc.unique(languages).to_pylist():
            texts = pc.fill_null(as_array(batch["text"]).cast(pa.string()).filter(pc.equal(languages, language)), "")
            own = np.uint64(xxhash.xxh3_64_intdigest(language, seed=1))  # unlike the hash of an equal word
            for first, n in cuts(texts, BYTES):
                table = word_table(pc.replace_substring_regex(texts.slice(first, n), BREAKS, " . "), lower=True)
                symbols = mix(hash_words(table.words) ^ own).view(np.int64)
                symbols[pc.equal(table.words, ".").to_numpy(zero_copy_only=False)] = 0
                yield language, table, symbols


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first.view(np.uint64) * np.uint64(3) + second.view(np.uint64)).view(np.int64)


def frequent_words(documents: DataFrame, minimum: int) -> DataFrame:
    """lang, word, symbol and n of all words found at least ``minimum`` times; a null word has its language's total."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, table, symbols in parts(batches):
            n = np.bincount(table.codes, minlength=len(symbols))
            real = symbols != 0
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([language] * (int(real.sum()) + 1)),
                "word": pa.concat_arrays([table.words.filter(pa.array(real)), pa.nulls(1, pa.string())]),
                "symbol": np.append(symbols[real], 0), "n": np.append(n[real], n[real].sum())})

    found = documents.select("text", "lang").mapInArrow(count, "lang string, word string, symbol long, n long")
    return (found.groupBy("lang", "word", "symbol").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= minimum) | F.col("word").isNull()))


def sketch(keys: DataFrame) -> np.ndarray:
    """A set of the ``key`` column's values by their low bits, ``SKETCH_BITS`` long whatever its size."""
    slot = F.col("key").bitwiseAND(F.lit(SKETCH_BITS - 1)) + 1
    rows = (keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    out = np.zeros(SKETCH_BITS // 8, np.uint8)
    for bucket, bits in rows:
        out[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def among(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.int64(SKETCH_BITS - 1)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0


def links(table: WordTable, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words of the sketch ``words``, and those followed in the same piece by another one."""
    usable = (among(words, symbols) & (symbols != 0))[table.codes]
    inner = usable[:-1] & usable[1:]
    borders = table.starts[1:-1]
    inner[borders[(borders > 0) & (borders < len(usable))] - 1] = False
    return np.flatnonzero(usable), np.flatnonzero(inner)


def frequent_pairs(documents: DataFrame, words: np.ndarray, minimum: int) -> DataFrame:
    """Keys of adjacent words of the sketch ``words`` that may occur ``minimum`` times or more together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, table, symbols in parts(batches):
            at = links(table, symbols, words)[1]
            pairs, n = np.unique(table.codes[at].astype(np.int64) * len(symbols) + table.codes[at + 1], return_counts=True)
            if len(pairs):
                keys = pair_keys(symbols[pairs // len(symbols)], symbols[pairs % len(symbols)])
                yield pa.RecordBatch.from_pydict({"key": keys, "n": n})

    found = documents.select("text", "lang").mapInArrow(count, "key long, n long")
    return found.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= minimum).select("key")


# ---- count automata

Level = tuple[np.ndarray, np.ndarray, np.ndarray]  # state before, symbol and weight of each arc, sorted by the first two
Automaton = list[Level]  # arc i of a level leads to state i of the next one

AUTOMATON = "range long, sizes array<int>, before binary, symbol binary, weight binary"


def level(before: np.ndarray, symbol: np.ndarray, weight: np.ndarray | None = None) -> tuple[np.ndarray, Level]:
    """Sorted arcs with the weights of equal ones summed, and the arc that each given one became."""
    symbols, rank = np.unique(symbol, return_inverse=True)
    keys, arc = np.unique(before * max(len(symbols), 1) + rank, return_inverse=True)
    total = np.bincount(arc, weight, len(keys)).astype(np.int64)
    return arc, (keys // max(len(symbols), 1), symbols[keys % max(len(symbols), 1)], total)


def automaton_of(table: WordTable, symbols: np.ndarray, words: np.ndarray, pairs: np.ndarray) -> Automaton:
    """Counts of all phrases of up to ``LONGEST`` words whose words and adjacent pairs are in the sketches."""
    at, linked = links(table, symbols, words)
    follows = np.zeros(len(table.codes) + LONGEST, bool)
    follows[linked] = among(pairs, pair_keys(symbols[table.codes[linked]], symbols[table.codes[linked + 1]]))
    state, out = np.zeros(len(at), np.int64), []
    for depth in range(LONGEST):
        if depth:
            on = follows[at + depth - 1]
            at, state = at[on], state[on]
        state, arcs = level(state, symbols[table.codes[at + depth]])
        out.append(arcs)
    return out


def united(automata: list[Automaton]) -> Automaton:
    """One automaton with the sums of all counts."""
    if len(automata) == 1:
        return automata[0]
    states, out = [np.zeros(1, np.int64)] * len(automata), []
    for depth in range(LONGEST):
        arcs = [a[depth] for a in automata]
        arc, joined = level(np.concatenate([s[a[0]] for s, a in zip(states, arcs)]),
                            np.concatenate([a[1] for a in arcs]), np.concatenate([a[2] for a in arcs]))
        out.append(joined)
        states = np.split(arc, np.cumsum([len(a[0]) for a in arcs])[:-1])
    return out


def pruned(automaton: Automaton, minimum: int) -> Automaton:
    """Without the arcs of less weight; no arc weighs more than the one before it."""
    out, number = [], np.zeros(1, np.int64)
    for before, symbol, weight in automaton:
        on = weight >= minimum
        out.append((number[before[on]], symbol[on], weight[on]))
        number = np.cumsum(on) - 1
    return out


def range_of(symbol, bits: int):
    """Number of the range of first words that ``symbol`` falls into: its top ``bits`` bits."""
    return symbol >> (64 - bits)


def by_range(automaton: Automaton, bits: int) -> Iterator[tuple[int, Automaton]]:
    """Cut an automaton by the range of its first symbols."""
    numbers = range_of(automaton[0][1], bits)
    for number in np.unique(numbers).tolist():
        low, high = np.searchsorted(numbers, [number, number + 1])
        own, start = [tuple(x[low:high] for x in automaton[0])], low
        for arcs in automaton[1:]:
            low, high = np.searchsorted(arcs[0], [low, high])
            own.append((arcs[0][low:high] - start, arcs[1][low:high], arcs[2][low:high]))
            start = low
        yield number, own


def arcs_in(automata: list[Automaton]) -> int:
    return sum(len(a[0]) for automaton in automata for a in automaton)


def as_rows(numbered: list[tuple[int, Automaton]]) -> pa.RecordBatch:
    schema = pa.schema([("range", pa.int64()), ("sizes", pa.list_(pa.int32())), *((c, pa.binary()) for c in ("before", "symbol", "weight"))])
    rows = [{"range": n, "sizes": [len(arcs[0]) for arcs in a]}
            | {c: b"".join(arcs[i].astype(np.int64).tobytes() for arcs in a) for i, c in enumerate(("before", "symbol", "weight"))}
            for n, a in numbered]
    return pa.RecordBatch.from_pylist(rows, schema)


def from_row(row: dict) -> Automaton:
    ends = np.cumsum(row["sizes"])[:-1]
    return list(zip(*(np.split(np.frombuffer(row[c], np.int64), ends) for c in ("before", "symbol", "weight"))))


def phrase_counts(documents: DataFrame, words: np.ndarray, pairs: np.ndarray, minimum: int, bits: int) -> DataFrame:
    """Automata of all phrases found ``minimum`` times or more, one row per range of first words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Automaton] = []
        for _, table, symbols in parts(batches):
            held.append(automaton_of(table, symbols, words, pairs))
            if arcs_in(held) > ARCS:
                held = [united(held)]
                if arcs_in(held) > ARCS // 2:
                    yield as_rows(list(by_range(held.pop(), bits)))
        if held:
            yield as_rows(list(by_range(united(held), bits)))

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if held and row["range"] != now:
                    yield as_rows([(now, pruned(united(held), minimum))])
                    held = []
                now = row["range"]
                held.append(from_row(row))
                if arcs_in(held) > ARCS and len(held) > 8:
                    held = [united(held)]
        if held:
            yield as_rows([(now, pruned(united(held), minimum))])

    shards = documents.select("text", "lang").mapInArrow(read, AUTOMATON)
    return shards.repartition("range").sortWithinPartitions("range").mapInArrow(unite, AUTOMATON)


# ---- the parts of each phrase

REQUEST = "range long, phrase array<long>, cut int, a long, l long"


def requests(counts: DataFrame, bits: int) -> DataFrame:
    """For every phrase and cut: count of the phrase (a) and of its first ``cut`` words (l), addressed to the range
    that counts the rest. A request with a null cut tells a phrase that a longer one around it occurs ``a`` times."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("range", pa.int64()), ("phrase", pa.list_(pa.int64())), ("cut", pa.int32()), ("a", pa.int64()), ("l", pa.int64())])

        def rows(phrases, cut, a, first, to) -> pa.RecordBatch:
            size = phrases.shape[1]
            lists = pa.ListArray.from_arrays(np.arange(0, len(phrases) * size + 1, size, dtype=np.int32), np.ascontiguousarray(phrases).ravel())
            cuts_of = pa.nulls(len(a), pa.int32()) if cut is None else pa.array(np.full(len(a), cut, np.int32))
            return pa.RecordBatch.from_arrays([pa.array(range_of(to, bits)), lists, cuts_of, pa.array(a), pa.array(first)], schema=schema)

        for batch in batches:
            for row in batch.to_pylist():
                phrases, weights = np.zeros((1, 0), np.int64), np.zeros((1, 0), np.int64)
                for before, symbol, weight in from_row(row):
                    phrases = np.column_stack([phrases[before], symbol])
                    weights = np.column_stack([weights[before], weight])
                    size = phrases.shape[1]
                    if size < 2 or not len(phrases):
                        continue
                    for cut in range(1, size):
                        yield rows(phrases, cut, weight, weights[:, cut - 1], phrases[:, cut])
                    if size > 2:
                        for inner in (phrases[:, :-1], phrases[:, 1:]):
                            yield rows(inner, None, weight, weight, inner[:, 0])

    return counts.mapInArrow(ask, REQUEST)


def found_in(automaton: Automaton, phrases: np.ndarray) -> np.ndarray:
    """Weights of ``phrases`` (a row of symbols each) in an automaton that holds them all."""
    state = np.zeros(len(phrases), np.int64)
    for column, (before, symbol, _) in zip(phrases.T, automaton):
        symbols, rank = np.unique(symbol, return_inverse=True)
        state = np.searchsorted(before * len(symbols) + rank, state * len(symbols) + np.searchsorted(symbols, column))
    return automaton[phrases.shape[1] - 1][2][state]


def with_rest(asked: DataFrame, counts: DataFrame) -> DataFrame:
    """Answer requests: phrase, cut, a, l and the count r of the words after the cut."""
    empty = [F.lit(None).cast(t).alias(c) for c, t in (x.split(" ") for x in AUTOMATON.split(", ")[1:])]
    blank = [F.lit(None).cast(t).alias(c) for c, t in (x.split(" ") for x in REQUEST.split(", ")[1:])]
    both = (counts.select("*", *blank).unionByName(asked.where("cut IS NOT NULL").select("*", *empty))
            .repartition("range").sortWithinPartitions("range", F.col("cut").asc_nulls_first(), F.size("phrase")))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = None
        for batch in batches:
            number = batch["range"].to_numpy()
            cut = pc.fill_null(batch["cut"], 0).to_numpy()
            size = pc.fill_null(pc.list_value_length(batch["phrase"]), 0).to_numpy()
            borders = np.flatnonzero((np.diff(number) != 0) | (np.diff(cut) != 0) | (np.diff(size) != 0)) + 1
            for first, last in zip([0, *borders], [*borders, batch.num_rows]):
                rows = batch.slice(first, last - first)
                if cut[first] == 0:
                    automaton = from_row(rows.to_pylist()[0])
                    continue
                phrases = rows["phrase"].flatten().to_numpy().reshape(len(rows), -1)
                yield pa.RecordBatch.from_arrays(
                    [rows[c] for c in ("phrase", "cut", "a", "l")] + [pa.array(found_in(automaton, phrases[:, cut[first]:]))],
                    names=["phrase", "cut", "a", "l", "r"])

    return both.mapInArrow(answer, "phrase array<long>, cut int, a long, l long, r long")


# ---- scores

def worst_cut(scored: DataFrame) -> DataFrame:
    """Replace ``cuts`` (structs of cut, l, r) by the l, r and score of the cut with the least 1000 * a * n / (l * r),
    rounded down; the products are exact far beyond 64 bits."""
    big = "DECIMAL(38,0)"
    score = f"CAST((CAST(1000 AS {big}) * a * n) DIV (CAST(c.l AS {big}) * c.r) AS BIGINT)"
    least = F.expr(f"array_min(transform(cuts, c -> struct({score} AS score, c.cut AS cut, c.l AS l, c.r AS r)))")
    return scored.withColumn("_least", least).select("*", "_least.l", "_least.r", "_least.score").drop("cuts", "_least")


def collocations(documents: DataFrame, minimum: int = MINIMUM, most: int = MOST) -> DataFrame:
    """The ``most`` strongest phrases of 2 to 5 words of every language in ``documents`` (text, lang).

    A phrase occurs ``minimum`` times or more (a), and more often than every longer phrase around it. Its score is
    1000 * a * n / (l * r), rounded down, for the cut into two parts, found l and r times, that gives the least; n is
    the number of words of the language. Returns lang, rank, phrase, a, l, r, n and score.
    """
    spark = documents.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = run_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    known = stored(frequent_words(documents, minimum), "frequent-words")
    names, totals = known.where("word IS NOT NULL"), known.where("word IS NULL").select("lang", "n")
    total = totals.agg(F.sum("n")).first()[0] or 0
    bits = max(4, min(40, (total // RANGE_WORDS).bit_length()))
    words = sketch(names.select(F.col("symbol").alias("key")))
    pairs = sketch(frequent_pairs(documents, words, minimum))
    counts = stored(phrase_counts(documents, words, pairs, minimum, bits), "phrase-counts")
    asked = requests(counts, bits)
    around = asked.where("cut IS NULL").select("phrase", F.lit(None).cast("long").alias("count"), F.lit(None).cast("struct<cut:int,l:bigint,r:bigint>").alias("part"), F.col("a").alias("around"))
    own = with_rest(asked, counts).select("phrase", F.col("a").alias("count"), F.struct("cut", "l", "r").alias("part"), F.lit(None).cast("long").alias("around"))
    phrases = (own.unionByName(around).groupBy("phrase")
               .agg(F.max("count").alias("a"), F.collect_list("part").alias("cuts"), F.max("around").alias("around"))
               .where("around IS NULL OR around < a").drop("around"))
    spelled = (phrases.select("*", F.posexplode("phrase").alias("place", "symbol"))
               .join(names.select("symbol", "lang", "word"), "symbol")
               .groupBy("phrase").agg(F.first("lang").alias("lang"), F.first("a").alias("a"), F.first("cuts").alias("cuts"),
                                      F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
               .select("lang", F.array_join(F.col("words.word"), " ").alias("phrase"), "a", "cuts"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (worst_cut(spelled.join(totals, "lang")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of ``documents``."""
    return collocations(load_table(spark, data_dir, "documents"))
