"""Text corpus jobs against brute-force versions, round trips and held-out accuracy.

All texts are made up for these tests, personal data and insults included.
"""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchflow.llm import bpe, disclosure, lattice_lm, mixing, ngram_join, quality, topk_search, toxicity, training_order
from matchflow.llm.words import word_counts, word_table

ODD = [None, "", "  \t\n", "one", "a b c", "A b\x0bC\x1fd", "é é ́x\xa0y 😀", "w " * 3000, "x<|endoftext|>y", "İ ΣΑΣ don't we'LL"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_words_are_split_at_ascii_white_space_only():
    texts = pa.array(ODD, pa.string())
    table = word_table(texts)
    listed = table.words.to_pylist()
    for i, text in enumerate(ODD):
        assert [listed[c] for c in table.codes[table.starts[i]:table.starts[i + 1]]] == words(text)
    assert word_counts(texts).tolist() == [len(words(t)) for t in ODD]
    assert word_counts(texts.slice(3, 4)).tolist() == [len(words(t)) for t in ODD[3:7]]


def test_bpe_equals_the_library_and_decodes_back(spark):
    content = bpe.tokenizer_json()
    tokenizer = bpe.Vocabulary(content).tokenizer
    rows = frame(spark, [(i, t) for i, t in enumerate(ODD)], "doc_id int, text string")
    coded = rows.select("doc_id", bpe.encode(rows.text, content).alias("ids"))
    for row in coded.withColumn("back", bpe.decode(coded.ids, content)).collect():
        expected = tokenizer.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.back == tokenizer.decode(expected, skip_special_tokens=False)


def brute_components(texts, rule):
    sets = []
    for text in texts:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = rule.words
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()})
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= rule.percent * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label, [len(s) for s in sets]


@pytest.mark.parametrize("rule", [ngram_join.Rule(4, 85), ngram_join.Rule()])
def test_ngram_join_finds_every_link(spark, rule):
    rng = random.Random(rule.words)
    passage = [f"p{i}" for i in range(40)]
    texts = list(ODD)
    for _ in range(12):
        own = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 8, 40, 120]))] + passage * rng.randrange(2)
        for _ in range(rng.randrange(1, 9)):  # a family of near copies
            copy = list(own)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(9999)}"
            texts.append(" ".join(copy))
    found = ngram_join.similar_documents(frame(spark, list(enumerate(texts)), "doc_id long, text string"), rule).collect()
    labels, sizes = brute_components(texts, rule)
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in found} == {i: (labels[i], sizes[i]) for i in range(len(texts))}


def test_ngram_join_of_an_empty_table(spark):
    assert ngram_join.similar_documents(frame(spark, [], "doc_id long, text string"), ngram_join.Rule()).count() == 0


def test_one_document_of_each_component_stays_whatever_the_ids(spark):
    def text(name):
        return " ".join(f"{name}{i}" for i in range(30))

    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (None, text("c")),  # several null ids
            (7, text("d")), (7, text("e")), (8, text("e") + " more"), (9, text("d")),  # one id on two unrelated texts
            (None, None), (None, " ")]
    kept = ngram_join.keep_one(spark, frame(spark, rows, "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, kept)) == Counter([
        (None, text("a")), (None, text("b")), (None, text("c")), (7, text("d")), (7, text("e")), (None, None), (None, " ")])


def test_feistel_is_a_permutation():
    for n in (0, 1, 2, 3, 17, 1000):
        assert sorted(training_order.feistel(np.arange(n), n, 5).tolist()) == list(range(n))
    assert training_order.feistel(np.arange(99), 99, 5).tolist() != training_order.feistel(np.arange(99), 99, 6).tolist()


def test_shards_give_back_every_token(spark, small_dir, scratch):
    order = training_order.training_order(spark, small_dir, out=f"{scratch}/shards").toPandas()
    assert sorted(order.slot) == list(range(len(order)))
    records = training_order.read_shards(spark, f"{scratch}/shards").toPandas().set_index("slot").tokens
    content = bpe.tokenizer_json()
    texts = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").toPandas().set_index("doc_id").text
    tokenizer = bpe.Vocabulary(content).tokenizer
    found = {}
    for slot, n, parts in zip(order.slot, order.n_tokens, order.parts):
        ends = [p["at"] for p in parts[1:]] + [n]
        for part, end in zip(parts, ends):
            found.setdefault(part["doc_id"], []).append((part["first"], records[slot][part["at"]:end]))
    assert found.keys() == set(texts.index)
    for doc_id, parts in found.items():
        parts.sort(key=lambda p: p[0])
        assert [p[0] for p in parts] == np.cumsum([0, *(len(p[1]) for p in parts[:-1])]).tolist()
        assert np.concatenate([p[1] for p in parts]).tolist() == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 49407]


def test_sequences_are_packed_and_read_from_any_slot(spark, scratch):
    content, length = bpe.tokenizer_json(), 4
    rows = frame(spark, [(i, t) for i, t in enumerate(ODD)], "doc_id int, text string").coalesce(1)
    packed = training_order.sequences(rows, content, length)
    assert [r.n_tokens for r in packed.collect()][:-1] == [length] * (packed.count() - 1)  # only the last one is filled up
    packed.select("tokens").write.parquet(f"{scratch}/stored")
    training_order.write_shards(training_order.slots(spark.read.parquet(f"{scratch}/stored"), 3), f"{scratch}/shards", rows=100)
    everything = sorted(map(tuple, training_order.read_shards(spark, f"{scratch}/shards", length, 100).collect()))
    for start in (0, 1, 99, 100, 250, len(everything)):
        resumed = training_order.read_shards(spark, f"{scratch}/shards", length, 100, start=start)
        assert sorted(map(tuple, resumed.collect())) == everything[start:]


def test_base_counts_of_quality_rules():
    def repeated(w):
        seen, covered = Counter(zip(w, w[1:], w[2:])), set()
        for i in range(len(w) - 2):
            if seen[tuple(w[i:i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        return len(covered)

    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choice("abc") for _ in range(rng.randrange(14))) for _ in range(300)] + ["x #\nx #\n\nx #\n y"]
    array = pa.array(texts, pa.string())
    counts = quality.base_counts(array, word_table(array))
    assert counts["n_repeat_words"].tolist() == [repeated(words(t)) for t in texts]
    assert counts["word_chars"].tolist() == [sum(map(len, words(t))) for t in texts]
    assert (counts["n_dup_lines"][-1], counts["n_symbols"][-1]) == (2, 3)


def labelled(rng, n, mark):
    texts, labels = [], []
    for i in range(n):
        w = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(20, 90))]
        labels.append(i % 2)
        texts.append(" ".join(mark(w, rng) if i % 2 else w))
    return pa.array(texts), np.array(labels, dtype=float)


def test_quality_model_on_unseen_texts():
    texts, labels = labelled(random.Random(1), 900, lambda w, rng: [x + "##" for x in w])
    model = quality.fit(texts[:600], labels[:600])
    assert ((quality.scores(word_table(texts[600:]), model) > 0) == labels[600:]).mean() > 0.97


def test_toxicity_model_learns_that_two_terms_are_worse_together():
    def pair(w, rng):
        return [*w, "insultword", "groupname"]

    texts, labels = labelled(random.Random(2), 1200, pair)
    alone = [f"{t} {('insultword', 'groupname')[i % 4 // 2]}" if i % 2 == 0 else t for i, t in enumerate(texts.to_pylist())]
    texts = pa.array(alone)
    model = toxicity.fit(texts[:900], labels[:900])
    assert ((toxicity.log_odds(word_table(texts[900:]), model) > 0) == labels[900:]).mean() > 0.97


def test_toxicity_model_learns_pairs_with_a_word_that_is_neutral_alone():
    rng = random.Random(9)
    # the group's name is in half of the toxic and half of the other texts
    kinds = [("insultword groupname", 1), ("slurword", 1), ("groupname", 0), ("insultword", 0), ("groupname", 0), ("", 0)]
    rows = [(" ".join([*(f"w{rng.randrange(400)}" for _ in range(rng.randrange(20, 90))), added]), label)
            for added, label in (kinds[i % 6] for i in range(3000))]
    texts, labels = pa.array([t for t, _ in rows]), np.array([y for _, y in rows], dtype=float)
    model = toxicity.fit(texts[:2400], labels[:2400])
    assert ((toxicity.log_odds(word_table(texts[2400:]), model) > 0) == labels[2400:]).mean() > 0.97


@pytest.mark.parametrize("labels", [np.zeros(0), np.ones(20)])
def test_models_without_two_labels_are_constant(labels):
    texts = pa.array(["a b c"] * len(labels), pa.string())
    odd = word_table(pa.array(ODD, pa.string()))
    assert len(set(quality.scores(odd, quality.fit(texts, labels)).round(6))) == 1
    assert len(set(toxicity.log_odds(odd, toxicity.fit(texts, labels)).round(6))) == 1


def test_pivot_keeps_the_sum_and_rounds_all_but_one():
    fractions = np.full(1001, 0.3)
    rounded = mixing.pivot(fractions, np.random.default_rng(1))
    assert abs(rounded.sum() - fractions.sum()) < 1e-6
    assert ((rounded > 0) & (rounded < 1)).sum() <= 1


def test_mix_meets_its_targets_on_every_run(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK", 40)  # several chunks, so that leftovers meet in the tree
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), "w " * rng.randrange(60)) for i in range(900)]
    units = mixing.units_of(frame(spark, rows + rows[:3], "doc_id long, source string, text string")).persist()
    first, again = (mixing.mixed_sizes(units.repartition(n)).toPandas().sort_values(["doc_id", "copies"]) for n in (2, 7))
    assert first.copies.tolist() == again.copies.tolist() and first.copies.max() <= 2
    for _, source in first.groupby(first.source.fillna("-")):
        assert abs((source["size"] * source.copies).sum() - source.target.iloc[0]) <= 2 * source["size"].max()


def test_source_targets_share_the_excess(spark):
    sizes = frame(spark, [("a", 10), ("b", 1000), ("c", 1000), (None, 90)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a and the null source end at twice their size; b and c share the rest 2 : 1
    assert targets == pytest.approx({"a": 20, "b": (3150 - 200) * 2 / 3, "c": (3150 - 200) / 3, None: 180})


def test_lattice_sums_over_all_segmentations():
    p = {"▁": 0.2, "a": 0.3, "b": 0.1, "▁a": 0.1, "ab": 0.05, "▁ab": 0.02}
    lattice = lattice_lm.Lattice({k: float(np.log(v)) for k, v in p.items()})
    assert np.exp(lattice.word("ab")) == pytest.approx(0.2 * 0.3 * 0.1 + 0.1 * 0.1 + 0.2 * 0.05 + 0.02)


def test_base_score_of_single_tokens(spark):
    texts = ["a b A", "b c", None, "z a"]
    rows = frame(spark, [(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    scored = {r.doc_id: r for r in lattice_lm.score_documents(rows, rows.doc_id == 3, lattice_lm.pieces_model()).collect()}
    counts = Counter("a b a b c".split()) | Counter({"end": 3})
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        tokens = [*words((text or "").lower()), "end"]
        assert (scored[i].n_tokens, scored[i].train_tokens) == (len(tokens), total)
        assert scored[i].n_known == sum(t in counts for t in tokens)
        assert scored[i].base_score == pytest.approx(sum(np.log10((counts[t] + .1) / (total + .1 * (distinct + 1))) for t in tokens))
        assert scored[i].score < 0


def test_top_k_equals_a_full_scan(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (700, 6))
    ids = np.arange(700)
    ids[5] = 100  # an id that two rows share
    rows = frame(spark, [(int(i), v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, vector array<long>")
    expected = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[q]
        best = [j for j in np.lexsort((ids, -scores)) if j != q][:5]
        expected += [(int(ids[q]), n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(best)]
    assert sorted(map(tuple, topk_search.top_k(rows, rows.where("vec_id % 50 = 0")).collect())) == sorted(expected)
    found, _ = topk_search.search_shard(vectors[:3], ids, vectors, 4, block=16)
    assert found.shape == (3, 4)


def test_personal_data_spans_and_masks(spark):
    text = "mail a.b@x.example.com, ip 10.0.0.255 not 10.0.0.256; card 4111 1111-1111 1111 not 4111111111111112; +1 (555) 010-0199 é"
    row = frame(spark, [(text,)], "text string").select(disclosure.base_spans(F.col("text")).alias("spans"), "text")
    spans = row.first().spans
    assert [(s.kind, text[s.start:s.end]) for s in spans] == [
        ("email", "a.b@x.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-0199")]
    masked = row.select(disclosure.masked(row.text, row.spans)).first()[0]
    assert masked == "mail <email>, ip <ip> not 10.0.0.256; card <card> not 4111111111111112; <phone> é"


def test_terms_that_give_personal_data_away(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(f"w{rng.randrange(40)}" for _ in range(30)) + (f" reachme a{i}@x.example.com now" if i % 9 == 0 else "")) for i in range(400)]
    documents = frame(spark, rows, "doc_id long, text string")
    terms = disclosure.disclosing_terms(documents, disclosure.described(documents))
    assert {"reachme", "now"} <= {r.term for r in terms.collect()} and terms.where("term like 'w%'").count() == 0


def test_terms_that_give_personal_data_away_are_marked_everywhere(spark):
    rng = random.Random(7)

    def filler(n):
        return " ".join(f"w{rng.randrange(40)}" for _ in range(n))

    texts = [f"{filler(30)} reachme a{i}@x.example.com" for i in range(60)]
    texts += [None, "", f"{filler(900)}\n\t Reachme, {filler(400)} é😀 reachme", "reachme  reachme", f"{'x' * 990} {'y' * 9} reachme {'z' * 3000} reachme",
              f"{filler(60)} reachme {filler(60)} b@x.example.com,reachme {filler(60)} reachme"]
    documents = frame(spark, list(enumerate(texts)), "doc_id long, text string")
    found = disclosure.described(documents)
    rows = disclosure.with_terms(found, disclosure.term_spans(documents, found)).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        marked = sorted((s.start, s.end) for s in row.spans if s.kind == "term")
        expected = [m.span() for m in re.finditer(r"(?<!\S)reachme,?(?!\S)|(?<=com),reachme", text, re.I)]
        assert marked == expected, text[:80]
    assert len(rows) == len(texts)


def test_memory_of_fitting_the_quality_model_follows_its_rows(monkeypatch):
    """The n-grams of all words are never held at once."""
    monkeypatch.setattr(quality, "PART_BYTES", 1 << 17)
    rng = random.Random(4)
    texts = pa.array([" ".join("".join(rng.choices("abcdefghij", k=8)) for _ in range(500)) for _ in range(300)])
    tracemalloc.start()
    quality.fit(texts, np.arange(300) % 2.0, epochs=1, batch=20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 * texts.nbytes


def test_copies_of_one_text_are_joined_through_the_original(spark, monkeypatch):
    """Few pairs of a family remain once its texts are linked to the one with the fewest edits. Texts made up for this test."""
    rng = random.Random(11)
    texts = [" ".join(f"w{i}" for i in range(600))]
    for i in range(120):
        edited = texts[0].split()
        for at in rng.sample(range(600), 10 if i % 4 else 6):
            edited[at] = f"edit{i}x{at}"
        texts.append(" ".join(edited))
    pairs, verified = [], ngram_join.verified

    def counting(found, *rest):
        pairs.append(found.count())
        return verified(found, *rest)

    monkeypatch.setattr(ngram_join, "verified", counting)
    found = ngram_join.similar_documents(frame(spark, list(enumerate(texts)), "doc_id long, text string"), ngram_join.Rule(4, 85))
    assert {r.component_id for r in found.collect()} == {0}
    assert pairs[1] < 30
