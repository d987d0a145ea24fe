r"""Personal data and the terms that give it away, found with Spark expressions only.

Four kinds of personal data are found by their form. A word near them can reveal
that such data stands there, too. How strongly it does is estimated from the
whole corpus: the pointwise mutual information of "this term" and "personal data
of this kind within ``NEAR_WORDS`` words", as a share of the information that
the data's presence carries at all. Terms from ``DISCLOSES`` on are replaced by a
general mark wherever they stand, as the data itself is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.sources.tables import load_table, run_dir

#: Forms of personal data. Groups never give back what they took, which keeps long texts cheap.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a kind to be possible.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][0-9\x20-]{11}", "phone": r"\+[0-9]"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
WORD = r"[^\x20\x09-\x0D]+"
#: Characters after which a text may be cut to find words in it.
PIECE_CHARACTERS = 1000
#: Such a piece, up to the end of its last word; pieces follow each other without gaps.
PIECE = rf"(?s).{{1,{PIECE_CHARACTERS}}}+[^\x20\x09-\x0D]*+"
#: Matches whose places are counted together.
BLOCK = 128
#: Characters of the pieces in which places of a long text are looked up.
CUT = 1000
SPAN = "struct<kind:string,start:int,end:int>"
NEAR_WORDS = 5
#: Characters on either side that are searched for those words.
NEAR_CHARACTERS = 80
#: Share of the data's information content from which a term discloses it.
DISCLOSES = 0.9
#: Times that a term must stand near a kind of data before its rate means anything.
LEAST_SEEN = 5
#: Documents whose marks may be sent to all executors; more are joined by a shuffle.
SENT_ROWS = 200_000
#: Spellings of disclosing terms that may be sent to all executors; more are joined by a shuffle.
SENT_WORDS = 1_000_000


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str) -> Column:
    """Successive matches of ``pattern`` as an array of (start, end, value), in code points, end exclusive.

    Places are counted within blocks of matches and then moved by the length of all earlier blocks: every step of
    an aggregation copies what it has gathered, which must stay short.
    """
    between = F.filter(F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"))), lambda x: x["value"].isNotNull())

    def placed(block: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found"))

        def step(state: Column, x: Column) -> Column:
            begin = state["at"] + x["gap"]
            end = begin + F.length(x["value"])
            return F.struct(end.alias("at"), F.concat(state["found"], F.array(F.struct(
                begin.alias("start"), end.alias("end"), x["value"].alias("value")))).alias("found"))

        return F.aggregate(block, start, step)

    def moved(blocks: Column) -> Column:
        before = F.aggregate(blocks, F.array(F.lit(0)), lambda sums, b: F.concat(sums, F.array(F.element_at(sums, -1) + b["at"])))
        return F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), lambda b, offset: F.transform(b["found"], lambda m: F.struct(
            (m["start"] + offset).alias("start"), (m["end"] + offset).alias("end"), m["value"].alias("value")))))

    return bound(bound(between, lambda found: F.transform(in_order(found), placed)), moved)


def in_order(found: Column) -> Column:
    """The array ``found`` as blocks of ``BLOCK`` entries."""
    numbers = F.sequence(F.lit(0), F.floor((F.greatest(F.size(found), F.lit(1)) - 1) / BLOCK).cast("int"))
    return F.transform(numbers, lambda i: F.slice(found, i * BLOCK + 1, F.lit(BLOCK)))


def cut_text(text: Column) -> Column:
    """``text`` in pieces of ``CUT`` characters, for :func:`stretch`."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{CUT}}}+"), F.lit(0))


def stretch(pieces: Column, first: Column, length: Column) -> Column:
    """``length`` characters (``CUT`` at most) from place ``first`` on, found without walking through the whole text."""
    at = F.floor(first / CUT).cast("int")
    two = F.concat(F.coalesce(F.get(pieces, at), F.lit("")), F.coalesce(F.get(pieces, at + 1), F.lit("")))
    return F.substring(two, (first % CUT + 1).cast("int"), length)


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits carries a valid check digit."""
    def weighed(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))
    return F.aggregate(places, F.lit(0), lambda total, i: total + weighed(i)) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """The test that a match of each kind must pass."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)


def spans_of_kind(text: Column, kind: str) -> Column:
    """Valid spans of one kind; texts that lack its signs are not searched."""
    valid = F.filter(matches(text, PATTERNS[kind]), lambda m: is_valid(kind, m["value"]))
    spans = F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return F.when(text.rlike(SIGNS[kind]), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def base_spans(text: Column) -> Column:
    """Spans of all four kinds in ``text``, by kind and then by place."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(*(spans_of_kind(text, kind) for kind in PATTERNS))


def plain_term(word: Column) -> Column:
    """A word without case, outer punctuation and particular digits."""
    return F.regexp_replace(F.regexp_replace(F.lower(word), r"^[\p{Punct}]+|[\p{Punct}]+$", ""), "[0-9]", "0")


def near_terms(text: Column, spans: Column) -> Column:
    """Words beside each span: an array of (of, term, start, end), ``of`` the kind of data."""
    def beside(pieces: Column, span: Column) -> Column:
        first = F.greatest(span["start"] - NEAR_CHARACTERS, F.lit(0))
        left = matches(stretch(pieces, first, span["start"] - first), WORD)
        left = F.filter(left, lambda w: (first == 0) | (w["start"] > 0))  # the first may be cut
        left = F.slice(left, F.greatest(F.size(left) - NEAR_WORDS + 1, F.lit(1)), F.lit(NEAR_WORDS))
        right = F.slice(matches(stretch(pieces, span["end"], F.lit(NEAR_CHARACTERS)), WORD), 1, NEAR_WORDS)

        def placed(words: Column, offset: Column) -> Column:
            return F.transform(words, lambda w: F.struct(
                span["kind"].alias("of"), plain_term(w["value"]).alias("term"),
                (w["start"] + offset).alias("start"), (w["end"] + offset).alias("end")))

        return F.concat(placed(left, first), placed(right, span["end"]))

    found = bound(cut_text(text), lambda pieces: F.flatten(F.transform(spans, lambda s: beside(pieces, s))))
    return F.filter(found, lambda w: w["term"] != "")


def described(documents: DataFrame) -> DataFrame:
    """Per document, without its text: row key, doc_id, base spans and the words beside them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (documents.select("doc_id", text.alias("text")).withColumn("base", base_spans(F.col("text")))
            .select(F.xxhash64("text").alias("text_key"), "doc_id", "base",
                    F.when(F.size("base") > 0, near_terms(F.col("text"), F.col("base"))).alias("near")))


def distinct_words(documents: DataFrame) -> DataFrame:
    """Words as they are written, with their number: (word, n)."""
    return (documents.select(F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
            .groupBy("word").agg(F.count("*").alias("n")))


def disclosing_terms(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Terms whose presence gives a kind of personal data away: (of, term, disclosure)."""
    return disclosing(distinct_words(documents), found)


def disclosing(words: DataFrame, found: DataFrame) -> DataFrame:
    """The disclosing terms among ``words`` (word, n)."""
    near = found.select(F.explode("near").alias("near")).groupBy("near.of", "near.term").agg(F.count("*").alias("n_near"))
    terms = words.groupBy(plain_term(F.col("word")).alias("term")).agg(F.sum("n").alias("n"))
    rates = near.groupBy("of").agg(F.sum("n_near").alias("n_kind")).crossJoin(F.broadcast(words.agg(F.sum("n").alias("n_words"))))
    information = -F.log2(F.least(F.col("n_kind") / F.col("n_words"), F.lit(1.0)))
    together = F.least(F.col("n_near") / F.col("n"), F.lit(1.0))  # a word may stand beside two spans
    mutual = F.log2(together) + information
    return (near.where(F.col("n_near") >= LEAST_SEEN).join(terms, "term").join(F.broadcast(rates), "of")
            .select("of", "term", (mutual / information).alias("disclosure")).where(F.col("disclosure") >= DISCLOSES))


def saved(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back."""
    path = run_dir(rows.sparkSession, "disclosure")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def places(documents: DataFrame, spellings: DataFrame) -> DataFrame:
    """Every place in the whole texts where one of ``spellings`` (word) stands: (text_key, start, end)."""
    if spellings.count() <= SENT_WORDS:
        spellings = F.broadcast(spellings)
    pieces = documents.select(F.xxhash64("text").alias("text_key"), F.explode(matches(F.col("text"), PIECE)).alias("piece"))
    # a word begins in the first characters of its piece, after as many spaces as its position says
    head = F.translate(F.substring("piece.value", 1, PIECE_CHARACTERS), "\t\n\x0b\f\r", " " * 5)
    words = pieces.select("text_key", F.col("piece.start").alias("offset"), head.alias("head"),
                          F.posexplode(F.split("piece.value", r"[\x20\x09-\x0D]", -1)).alias("at", "word"))
    before = F.when(F.col("at") == 0, 0).otherwise(F.length(F.expr("substring_index(head, ' ', at)")) + 1)
    return (words.join(spellings, "word").withColumn("start", F.col("offset") + before)
            .select("text_key", "start", (F.col("start") + F.length("word")).alias("end")))


def term_spans(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Spans of disclosing terms in all texts: text_key and spans, for texts that have any.

    Beside personal data, a term also counts where no space parts it from the data.
    """
    words = saved(distinct_words(documents))
    terms = saved(disclosing(words, found))
    spellings = saved(words.withColumn("term", plain_term(F.col("word"))).join(terms, "term", "left_semi").select("word"))
    beside = (found.select("text_key", F.explode("near").alias("near")).select("text_key", "near.*")
              .join(terms, ["of", "term"]).select("text_key", "start", "end"))
    # the last word beside the data may be cut, so the longest span from each start counts
    each = places(documents, spellings).unionByName(beside).groupBy("text_key", "start").agg(F.max("end").alias("end"))
    spans = F.array_sort(F.collect_list(F.struct(F.lit("term").alias("kind"), "start", "end")))
    return saved(each.groupBy("text_key").agg(spans.alias("terms")))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def with_terms(found: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``spans`` to rows with text_key and base: the base spans and then the terms outside them."""
    if terms.count() <= SENT_ROWS:
        terms = F.broadcast(terms)
    apart = F.filter("terms", lambda t: ~F.exists("base", lambda b: (t["start"] < b["end"]) & (b["start"] < t["end"])))
    return found.join(terms, "text_key", "left").withColumn("spans", F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.concat("base", apart)))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans give one mark."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def kept(pieces: Column, first: Column, length: Column) -> Column:
        return F.when(length <= CUT, stretch(pieces, first, length)).otherwise(F.substring(text, first + 1, length))

    def marked(pieces: Column, block: Column, at: Column) -> Column:
        def step(state: Column, s: Column) -> Column:
            out = F.concat(state["out"], kept(pieces, state["at"], s["start"] - state["at"]), F.lit("<"), s["kind"], F.lit(">"))
            return F.struct(F.when(s["start"] >= state["at"], out).otherwise(state["out"]).alias("out"),
                            F.greatest(state["at"], s["end"]).alias("at"))

        return F.aggregate(block, F.struct(F.lit("").alias("out"), at.alias("at")), step, lambda s: s["out"])

    def whole(pieces: Column, blocks: Column) -> Column:
        # where the spans of all earlier blocks end
        ends = F.aggregate(blocks, F.array(F.lit(0)), lambda ends, b: F.concat(ends, F.array(
            F.greatest(F.element_at(ends, -1), F.array_max(F.transform(b, lambda s: s["end"]))))))
        return bound(ends, lambda ends: F.concat(
            F.array_join(F.zip_with(blocks, F.slice(ends, F.lit(1), F.size(blocks)), lambda b, at: marked(pieces, b, at)), ""),
            F.substring(text, F.element_at(ends, -1) + 1, F.length(text))))

    return bound(cut_text(text), lambda pieces: bound(in_order(ordered), lambda blocks: whole(pieces, blocks)))


def number_of(kind: str) -> Column:
    """Base spans of one kind as column ``n_<kind>``."""
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and disclosing terms in every whole text of ``documents``.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the base
    spans) and spans (all spans), one row per row. A null text is empty.
    """
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    path = run_dir(spark, "disclosure")
    described(documents).write.parquet(path)
    found = spark.read.parquet(path)
    count = [number_of(kind) for kind in PATTERNS]
    return with_terms(found.drop("near"), term_spans(documents, found)).select(
        "doc_id", *count, F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: ``docs`` with personal data and disclosing terms masked and n_chars brought up to date."""
    path = run_dir(spark, "disclosure")
    texts = docs.select("doc_id", "text")
    described(texts).where(F.size("base") > 0).write.parquet(path)
    found = spark.read.parquet(path)
    rows = docs.select("text", F.struct("*").alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"),
                       base_spans(F.col("text")).alias("base"))
    text = F.when(F.size("spans") > 0, masked(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    clean = with_terms(rows, term_spans(texts, found)).withColumn("text", text)
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))
