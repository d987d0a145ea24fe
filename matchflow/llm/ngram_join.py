"""Documents whose sets of word n-grams are similar: an exact grouped prefix join.

A document's set holds the hashes of its distinct runs of ``words`` words. Two
sets can only be similar (Jaccard) if the first few elements of each, in one
common order, share one. The order starts with the rarest of the n-grams whose
hashes lie in a fixed part of the range; the others follow by hash. Nearly every
document's prefix then consists of n-grams that no other document has, and the
document is done.

1. Documents of equal size and elements (and equal parity bits, which bound the
   difference of two sets) form one group, which takes part once.
2. Groups are first paired with a few of the groups that they share prefix
   elements with, those with the fewest n-grams of their own: in a family of
   edited copies, the texts nearest to the original, which most copies are
   similar to. Links found there give components, and only groups of different
   components are then paired with each other. A large family of copies so never
   makes all its pairs, yet no two similar documents end up in different
   components.
3. The pairs' members are compared by their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.llm.words import WordTable, hash_words, mix, small_batches, word_table
from matchflow.operators.components import connected_components
from matchflow.sources.tables import load_table, run_dir

#: N-grams with hashes from 0 to here (a quarter of all) are counted, so that the rare ones come first.
COUNTED_BELOW = 1 << 62
PARITY_WORDS = 16
#: Groups that each group is paired with before components are known.
FIRST_HUBS = 3
#: Keys that may be sent to all executors (16 bytes each); more are joined by a shuffle.
SENT_KEYS = 2_000_000


@dataclass(frozen=True)
class Rule:
    """Sets of ``words``-word n-grams are similar from ``percent`` of their union on."""

    words: int = 5
    percent: int = 80

    def prefix(self, size):
        """Elements of a set's prefix: it shares one with that of any similar set."""
        return size - -(-self.percent * size // 100) + 1


def shingles(table: WordTable, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text in ascending order: (hashes, starts).

    A text with fewer words has its whole sequence as one n-gram, one without words none.
    """
    own = hash_words(table.words)[table.codes] if len(table.words) else np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(table.counts)), table.counts)
    left = np.repeat(table.starts[1:], table.counts) - np.arange(len(own))  # words from here to the text's end
    size = np.minimum(np.repeat(table.counts, table.counts), words)
    h = np.zeros(len(own), np.uint64)
    for i in range(words):
        ahead = np.zeros_like(own)
        ahead[:len(own) - i] = own[i:] if i else own
        h = np.where(i < size, mix(h * np.uint64(31) + ahead + np.uint64(i + 1)), h)
    whole = left >= size
    h, text = h[whole], text[whole]
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return h[new], np.searchsorted(text[new], np.arange(len(table.counts) + 1))


def described(documents: DataFrame, rule: Rule) -> DataFrame:
    """Per document (doc_id, text): a hash of the text and its set's id, size, group, elements and parity bits.

    The elements are those in the counted range and, where these are too few for a prefix, the next ones by hash.
    """
    schema = (f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, text_key long, set_id long, n long, group long, "
              "elements array<long>, parity array<long>")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            h, starts = shingles(word_table(batch["text"], lower=True), rule.words)
            out = {"set_id": [], "group": [], "elements": [], "parity": []}
            for a, b in zip(starts[:-1], starts[1:]):
                own = h[a:b]
                counted = int(np.searchsorted(own, np.uint64(COUNTED_BELOW)))
                elements = own[:max(counted, rule.prefix(b - a) if b > a else 0)]
                bits = np.bincount((own & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
                parity = np.packbits(bits.astype(bool)).view(np.int64)
                out["set_id"].append(xxhash.xxh3_64_intdigest(own.tobytes()))
                out["group"].append(xxhash.xxh3_64_intdigest(elements.tobytes() + parity.tobytes(), seed=int(b - a)))
                out["elements"].append(elements.view(np.int64))
                out["parity"].append(parity)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "text_key": batch["text_key"],
                "set_id": np.array(out["set_id"], np.uint64).view(np.int64), "n": np.diff(starts),
                "group": np.array(out["group"], np.uint64).view(np.int64),
                "elements": pa.array(out["elements"], pa.list_(pa.int64())), "parity": pa.array(out["parity"], pa.list_(pa.int64()))})

    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(rows, schema)


def counted(shingle: Column) -> Column:
    return shingle.between(0, COUNTED_BELOW - 1)


def prefixes(groups: DataFrame, rule: Rule) -> DataFrame:
    """Prefix elements that several ``groups`` (group, n, elements) have: shingle, group, position and the group's ``own`` share.

    That is the share of its counted n-grams that no other group has. Counted n-grams that only one group has take the first
    positions; the others follow by their number of groups.
    """
    size = F.col("n") - F.ceil(rule.percent * F.col("n") / 100) + 1
    sized = groups.select("elements", "group", size.cast("int").alias("size"), F.size(F.filter("elements", counted)).alias("low"))
    elements = sized.select(F.explode("elements").alias("shingle"), "group", "size", "low")
    times = F.count("*").over(Window.partitionBy("shingle"))
    shared = elements.withColumn("times", times).where("times > 1")
    by_group = shared.groupBy("group", "size", "low").agg(
        F.sort_array(F.collect_list(F.when(counted(F.col("shingle")), F.struct("times", "shingle")))).alias("rare"),
        F.collect_list(F.when(~counted(F.col("shingle")), F.col("shingle"))).alias("later"))
    alone = F.col("low") - F.size("rare")
    first = F.slice("rare", F.lit(1), F.greatest(F.col("size") - alone, F.lit(0)))
    placed = F.concat(F.transform(first, lambda x, i: F.struct((alone + i).alias("at"), x["shingle"].alias("shingle"))),
                      F.transform("later", lambda x: F.struct(F.col("low").alias("at"), x.alias("shingle"))))
    own = (alone / F.greatest("low", F.lit(1))).alias("own")
    return by_group.select("group", own, F.explode(placed).alias("element")).select("element.shingle", "group", "element.at", "own")


def saved(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back."""
    path = run_dir(rows.sparkSession, "ngrams")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def may_be_similar(rule: Rule, a: str, b: str) -> Column:
    """Whether sizes and parity bits of the structs ``a`` and ``b`` (n, parity) allow enough common elements."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    differ = sum((F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    return (100 * F.least(n, m) >= rule.percent * F.greatest(n, m)) & (differ <= n + m - 2 * least_common(rule, n, m))


def least_common(rule: Rule, n: Column, m: Column) -> Column:
    """Common elements that similar sets of sizes ``n`` and ``m`` have at least."""
    return F.ceil(rule.percent * (n + m) / (100 + rule.percent) - 1e-9)


def can_start(rule: Rule, a: str, b: str) -> Column:
    """Whether an element at its places in ``a`` and ``b`` (n, at) can be the first common one of similar sets."""
    n, m, i, j = F.col(f"{a}.n"), F.col(f"{b}.n"), F.col(f"at_{a[-1]}"), F.col(f"at_{b[-1]}")
    return F.least(n - i, m - j) >= least_common(rule, n, m)


def verified(pairs: DataFrame, sets: DataFrame, documents: DataFrame, rule: Rule) -> DataFrame:
    """Of the group ``pairs`` (left, right), expanded to their members, the similar sets: (a, b)."""
    members = sets.where("n > 0").select("group", "set_id").distinct()
    wanted = saved(pairs.join(members.toDF("left", "a"), "left").join(members.toDF("right", "b"), "right")
                   .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    named = wanted.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    keys = saved(sets.join(named, "set_id", "left_semi").groupBy("set_id").agg(F.min("text_key").alias("text_key"))
                 .select("text_key").distinct())
    if keys.count() <= SENT_KEYS:
        keys = F.broadcast(keys)
    texts = documents.select(F.xxhash64("text").alias("text_key"), "text").join(keys, "text_key", "left_semi")

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            h, starts = shingles(word_table(batch["text"], lower=True), rule.words)
            ids = [xxhash.xxh3_64_intdigest(h[a:b].tobytes()) for a, b in zip(starts[:-1], starts[1:])]
            _, first = np.unique(np.array(ids, np.uint64), return_index=True)  # copies in a batch go once
            own = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(h.view(np.int64)))
            yield pa.RecordBatch.from_pydict({"set_id": np.array(ids, np.uint64).view(np.int64)[first], "own": own.take(pa.array(first))})

    own = texts.select("text").mapInArrow(whole_sets, "set_id long, own array<long>").dropDuplicates(["set_id"])
    both = (wanted.join(own.toDF("a", "own_a"), "a").join(own.toDF("b", "own_b"), "b")
            .withColumn("common", F.size(F.array_intersect("own_a", "own_b"))))
    similar = 100 * F.col("common") >= rule.percent * (F.size("own_a") + F.size("own_b") - F.col("common"))
    return saved(both.where(similar).select("a", "b"))


def similar_documents(documents: DataFrame, rule: Rule) -> DataFrame:
    """Component of every document under the links between similar sets.

    ``documents`` has doc_id and text. Returns, row by row, doc_id, text_key (a
    hash of the text), n_shingles, set_id, part and component_id: the smallest
    doc_id that links reach. Doc_ids may be null or repeat, so component_id can
    be the same for several components; ``part`` is not, but for texts without
    words. Words are lower-cased (A-Z). A null or wordless text has an empty
    set, links with nothing and is its own component. Rows with equal texts are
    linked, whether or not their doc_id repeats.
    """
    sets = saved(described(documents, rule))
    groups = sets.where("n > 0").select("group", "n", "elements", "parity").dropDuplicates(["group"])
    met = saved(prefixes(groups, rule))
    about = (sets.where("n > 0").join(met.select("group").distinct(), "group", "left_semi")
             .select("group", F.struct("n", "parity").alias("about")).dropDuplicates(["group"]))
    about = saved(about)

    # first each group with a few hubs of its elements, and members of one group with each other
    hubs = (met.groupBy("shingle").agg(F.count("*").alias("times"), F.min(F.struct("own", "group")).alias("least"))
            .where("times > 1").select("shingle", F.col("least.group").alias("hub")))
    common = met.join(hubs, "shingle").where("group <> hub").groupBy("group", "hub").agg(F.count("*").alias("n"))
    possible = (common.join(about, "group").join(about.toDF("hub", "other"), "hub").where(may_be_similar(rule, "about", "other"))
                .select("group", "hub", "n"))
    nearest = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("n"), "hub"))
    stars = (possible.withColumn("place", nearest).where(F.col("place") <= FIRST_HUBS)
             .select(F.col("group").alias("left"), F.col("hub").alias("right")))
    several = (sets.where("n > 0").groupBy("group").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
               .where("low < high").select(F.col("group").alias("left"), F.col("group").alias("right")))
    links = verified(stars.unionByName(several), sets, documents, rule)

    # then, of different components only, every two groups that share an element; elements of the same groups count once
    parts = connected_components(links)
    placed = (sets.where("n > 0").select("group", F.col("set_id").alias("node")).distinct().join(parts, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    whole = F.min("component") == F.max("component")  # a group that is split stands apart from every component
    component = placed.groupBy("group").agg(F.when(whole, F.min("component")).alias("component"))
    apart = met.join(component, "group", "left").withColumn("component", F.coalesce("component", "group"))
    holders = F.xxhash64(F.bit_xor(F.xxhash64("group")), F.count("*")).alias("holders")
    mixed = (apart.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), holders)
             .where("low < high").select("shingle", "holders"))
    apart = saved(apart.join(mixed, "shingle").groupBy("holders", "group", "component").agg(F.min("at").alias("at")).join(about, "group"))
    left, right = (apart.select("holders", *(F.col(c).alias(f"{c}_{side}") for c in ("group", "component", "about", "at"))) for side in "ab")
    crossing = (left.join(right, (left["holders"] == right["holders"]) & (F.col("group_a") < F.col("group_b"))
                          & (F.col("component_a") != F.col("component_b")) & can_start(rule, "about_a", "about_b")
                          & may_be_similar(rule, "about_a", "about_b"))
                .select(F.col("group_a").alias("left"), F.col("group_b").alias("right")).distinct())
    links = links.unionByName(verified(crossing, sets, documents, rule))

    parts = connected_components(links).toDF("set_id", "part")
    labelled = sets.select("doc_id", "text_key", "set_id", F.col("n").alias("n_shingles")).join(parts, "set_id", "left") \
        .withColumn("part", F.coalesce("part", "set_id"))
    least = labelled.where("n_shingles > 0").groupBy("part").agg(F.min("doc_id").alias("least"))
    return labelled.join(least, "part", "left").select(
        "doc_id", "text_key", "n_shingles", "set_id", "part",
        F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of ``documents`` that share 85 % of their 4-word n-grams: doc_id, n_shingles, component_id."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return similar_documents(documents, Rule(words=4, percent=85)).select("doc_id", "n_shingles", "component_id")


def keep_one(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: one document of each group of near duplicates stays, the one with the smallest doc_id.

    Texts without words, which are similar to nothing, all stay.
    """
    found = similar_documents(docs.select("doc_id", "text"), Rule())
    first = (found.where("n_shingles > 0").groupBy("part")
             .agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select("first.*"))
    chosen, key = first.select(F.struct("doc_id", "text_key").alias("_pick")), F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    keyed = docs.where(has_words).select(key.alias("_pick"), F.struct("*").alias("row"))
    picked = keyed.join(chosen, keyed["_pick"].eqNullSafe(chosen["_pick"]), "left_semi")
    return picked.dropDuplicates(["_pick"]).select("row.*").unionByName(docs.where(~has_words))
