"""Training-data operators against brute force, exact round trips and held-out accuracy.

All texts here, credentials included, are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from sensorflow.llm import (bytepairs, cotraining, katz, mixing, neardup, nearest, perplexity, secrets, sharding,
                            tokenfiles)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def texts(n=60, seed=3):
    """Random prose with nulls, empty texts, repeats, near copies and odd white space."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(80)] + ["É", "x y", "it's", "<|endoftext|>"]
    base = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 90))) for _ in range(n)]
    near = [t + " tail" for t in base[:15]]
    return [None, "", " \n\t", "one", "ONE", *base, *near, base[0], "a b\r\n\x0b c  " * 30]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 0) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).withColumn("shard", F.lit("clash")).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_lists():
    return [WORD.findall((t or "").encode().lower()) for t in texts()]


def test_weak_secrets_need_a_complement():
    key = "AKIA" + "B" * 16
    assert [k for _, k, _ in secrets.text_spans(f"id {key} end", 400)] == [1]
    token = "aB3" * 8
    assert secrets.text_spans(f"see {token} here", 400) == []
    linked = secrets.text_spans(f"login: anna and {token}", 400)
    assert [secrets.KINDS[k] for _, k, _ in linked] == ["login", "token"]
    assert secrets.text_spans(f"login: anna {'x ' * 400} {token}", 400) == []
    assert secrets.text_spans("token: password: abcdefghijklmnop", 400) == []


def test_redaction_keeps_rows_and_columns(spark, docs, nothing):
    row = spark.createDataFrame([(1, "a password=abcdefghijkl12 b", "en", "s", 0), (2, None, None, None, 0)], SCHEMA)
    assert [r.text for r in secrets.redact_secrets(row).orderBy("doc_id").collect()] == ["a [SECRET] b", None]
    assert secrets.redact_secrets(docs).columns == docs.columns
    assert secrets.find_secrets(nothing).count() == 0


def test_near_duplicates_equal_exact_components(docs, nothing):
    sets = [set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set() for w in word_lists()]
    component = list(range(len(sets)))
    for _ in sets:
        for a, b in itertools.combinations(range(len(sets)), 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: r for r in neardup.near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(len(sets))] == component
    assert [got[i].n_shingles for i in range(len(sets))] == list(map(len, sets))
    assert neardup.near_duplicates(nothing).count() == 0


def test_near_duplicates_of_a_whole_table(spark):
    path = f"{data_dir('sf0.01')}/documents.parquet"
    texts = {r.doc_id: WORD.findall((r.text or "").encode().lower()) for r in spark.read.parquet(path).collect()}
    sets = {i: frozenset(zip(w, w[1:])) if len(w) > 1 else frozenset(w) for i, w in texts.items()}
    component = {s: min(i for i in sets if sets[i] == s) for s in set(sets.values()) if s}
    links = [(a, b) for a, b in itertools.combinations(component, 2)
             if 10 * len(a) >= 8 * len(b) and 10 * len(b) >= 8 * len(a) and 100 * len(a & b) >= 80 * len(a | b)]
    assert links
    for _ in component:
        before = dict(component)
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
        if before == component:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicate_documents(spark, data_dir("sf0.01")).collect()}
    assert got == {i: (len(s), component.get(s, i)) for i, s in sets.items()}


def test_copies_meet_though_every_list_has_an_unrelated_hub(spark):
    rng, n = np.random.default_rng(4), neardup.COORDINATES
    value = lambda: (rng.integers(-2**62, 2**62, n) & ~31) | np.arange(n)
    copy, common, rows = value(), value(), []
    for hub in range(7):
        part = np.arange(n) % 14 // 2 == hub
        rows.append((hub, np.where(part, copy, common).tolist()))
        assert part.sum() < neardup.MATCHES
    other = np.where(np.arange(n) < 16, copy, value())
    rows += [(100, copy.tolist()), (101, copy.tolist()), (102, other.tolist())]
    classes = spark.createDataFrame(rows, "id long, keys array<long>")
    found = neardup.colliding_classes(classes).collect()
    assert {(r.id, r.component) for r in found} == {(101, 100), (102, 100), *((hub, 0) for hub in range(1, 7))}


def test_large_cluster_is_compared_across_blocks(spark, monkeypatch):
    words = [f"v{i}" for i in range(60)]
    rows = [(i, " ".join(words[:i % 60] + [f"new{i}"] + words[i % 60 + 1:]), None, None, 0) for i in range(90)]
    monkeypatch.setattr(neardup, "BLOCK_DOCS", 16)
    got = neardup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_mix_stays_within_a_block_of_its_weights(spark, docs, nothing):
    weights = {"a": 7, "b": 4, "c": 2, "d": 1}
    spec = spark.createDataFrame(list(weights.items()), "source string, weight int")
    turns = {r.source: r.turns for r in mixing.fair_round(spec).collect()}
    assert sorted(t for ts in turns.values() for t in ts) == list(range(14))
    for source, weight in weights.items():
        for slots in range(1, 15):
            assert abs(sum(t < slots for t in turns[source]) - slots * weight / 14) < 1
    mixed = mixing.mixed_documents(docs, block_bytes=500)
    assert mixed.columns == docs.columns
    assert sorted(r.doc_id for r in mixed.collect()) == list(range(len(texts())))
    assert mixing.mixed_documents(nothing).count() == 0


def test_corpus_keeps_the_order_of_the_mix(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    docs.drop("shard").write.parquet(str(tmp_path / "documents.parquet"))
    place = {(r.source, r.run): r.slot for r in mixing.mix_positions(docs).collect()}
    corpus = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(corpus) == len(texts()) and len(set(place.values())) > 3
    slots = [r.slot for r in corpus]
    assert slots == sorted(slots)
    source = {r.doc_id: r.source or "" for r in docs.collect()}
    assert {(source[r.doc_id], r.slot) for r in corpus} == {(s, slot) for (s, _), slot in place.items()}


def test_katz_probabilities_add_up_to_one(docs, monkeypatch):
    vocabulary = katz.Vocabulary(np.array([0, 1, 2, 3, 4, 5]), np.array([0, 5, 0, 9, 4, 2]), 20, 3)
    assert math.isclose(vocabulary.chance(np.arange(katz.END, 6)).sum(), 1)
    scores = {r.doc_id: r for r in katz.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    lists = [[*w, None] for w in word_lists()]
    counts = Counter(w for i, ws in enumerate(lists) if i % 3 for w in ws)
    total = sum(counts.values())
    for i, ws in enumerate(lists):
        assert (scores[i].n_tokens, scores[i].n_known) == (len(ws), sum(counts[w] > 0 for w in ws))
        assert math.isclose(scores[i].base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws))
        assert -math.inf < scores[i].score < 0


def test_katz_scores_equal_brute_force_over_many_blocks_and_parts(docs, monkeypatch):
    monkeypatch.setattr(katz, "TOKENS_PER_PART", 500)
    monkeypatch.setattr(katz, "BLOCK_BYTES", 1000)
    scores = {r.doc_id: r.score for r in katz.score_texts(docs, F.lit(True)).collect()}
    lists = [[*w, "end"] for w in word_lists()]
    pairs = Counter(p for ws in lists for p in zip(["start", *ws], ws))
    keep = katz.good_turing(Counter(pairs.values()))
    after = {}
    for (before, word), n in pairs.items():
        after.setdefault(before, {})[word] = n
    for ws, score in zip(lists, (scores[i] for i in range(len(lists)))):
        expected = 0
        for before, word in zip(["start", *ws], ws):
            seen = after[before]
            total, kept = sum(seen.values()), sum(n * keep[min(n, katz.DISCOUNTED + 1)] for n in seen.values())
            total += total - kept < 1e-6
            assert word in seen and kept <= total
            expected += math.log10(seen[word] * keep[min(seen[word], katz.DISCOUNTED + 1)] / total)
        assert math.isclose(score, expected, rel_tol=1e-9)


def test_katz_backs_off_to_unigrams_as_brute_force_does(docs, monkeypatch):
    monkeypatch.setattr(katz, "TOKENS_PER_PART", 20)
    monkeypatch.setattr(katz, "SENT_WORDS", 10)
    scores = {r.doc_id: r.score for r in katz.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    lists = [[*w, "end"] for w in word_lists()]
    learned = [ws for i, ws in enumerate(lists) if i % 3]
    counts = Counter(w for ws in learned for w in ws)
    pairs = Counter(p for ws in learned for p in zip(["start", *ws], ws))
    keep = katz.good_turing(Counter(pairs.values()))
    after = {}
    for (before, word), n in pairs.items():
        after.setdefault(before, {})[word] = n
    chance = lambda word: (counts[word] + 1) / (sum(counts.values()) + len(counts) + 1)
    unseen = 0
    for i, ws in enumerate(lists):
        expected = 0
        for before, word in zip(["start", *ws], ws):
            seen = after.get(before, {})
            total, kept = sum(seen.values()), sum(n * keep[min(n, katz.DISCOUNTED + 1)] for n in seen.values())
            total += total - kept < 1e-6
            left = (1 - kept / total) / (1 - sum(map(chance, seen))) if seen else 1
            unseen += word not in seen
            expected += math.log10(seen[word] * keep[min(seen[word], katz.DISCOUNTED + 1)] / total if word in seen
                                   else left * chance(word))
        assert math.isclose(scores[i], expected, rel_tol=1e-9)
    assert unseen > 100


def test_katz_knows_what_follows_a_rare_word_in_a_large_corpus(spark):
    texts = ["a " * 1_200_000, "red sky", "blue sea", "red sky", "red sea"]
    rows = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA)
    scores = {r.doc_id: r.score for r in katz.score_texts(rows, F.col("doc_id") < 3).collect()}
    assert scores[3] == scores[1] > scores[4] + 1


def test_katz_beats_unigrams_on_unseen_sequences(spark):
    rows = [(i, " ".join(f"k{(i + j) % 20}" for j in range(40)), None, None, 0) for i in range(60)]
    scores = katz.score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 3 != 0)
    unseen = scores.where("doc_id % 3 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert unseen[0] > 0.5 * unseen[1]


def test_token_files_round_trip(spark, docs, tmp_path):
    path, file = str(tmp_path / "tokens"), tokenizer_file(tokenfiles.TOKENIZER_FILE)
    tokenfiles.write_token_files(docs, path, file, metadata=("lang",))
    files = tokenfiles.read_token_files(spark, path)
    whole = tokenfiles.tokenizer(file)
    want = [whole.encode(t or "", add_special_tokens=False).ids + [tokenfiles.END_ID] for t in texts()]
    assert [r.ids for r in files.orderBy("doc_id").collect()] == want
    starts = [r.start for r in tokenfiles.token_index(files).orderBy("doc_id").collect()]
    assert starts == [0, *itertools.accumulate(map(len, want))][:-1]


def test_byte_pairs_of_long_texts(docs):
    file = tokenizer_file(bytepairs.RANK_FILE)
    bpe = bytepairs.encoding(file)
    for text in ("a  b\n\n c's 'st 12ab!!\u0085 x " * 40, " " * 12000 + "x" + "\n" * 11000 + " y "):
        assert bytepairs.encode(bpe, text, 50) == bpe.encode_ordinary(text)
    assert bpe.decode(bytepairs.encode(bpe, " " * 1_500_000 + "x")) == " " * 1_500_000 + "x"
    back = bytepairs.decode_documents(bytepairs.encode_documents(docs, file), file)
    assert [bytes(r.content).decode() for r in back.orderBy("doc_id").collect()] == [t or "" for t in texts()]


def test_classifier_on_held_out_pages(spark, nothing):
    rng = random.Random(1)
    junk = lambda i: " ".join(f"{rng.choice('abcdef')}##!" for _ in range(40))
    good = lambda i: " ".join(rng.choice(["soil", "rain", "field", "wind"]) for _ in range(40))
    rows = [(i, (good if i % 3 else junk)(i), "en", "s", 0) for i in range(150)] + [(150, None, None, None, None)]
    pages = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)] + [(60, None)], "doc_id long, quality int")
    model = cotraining.train(pages, labels)
    kept = {r.doc_id for r in cotraining.keep_good(pages, model).collect()}
    assert {i for i in range(60, 150) if i % 3} <= kept
    assert len([i for i in kept if i < 150 and i % 3 == 0]) <= 2
    assert cotraining.train(pages, labels.where("quality = 1")) is None
    assert cotraining.score(pages, None).where("kept").count() == 151
    assert cotraining.score(nothing, model).count() == 0


def test_shards_keep_groups_and_even_sizes(spark, docs, nothing):
    rows = sharding.assign_shards(docs, 4).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(4))
    shard = {r.doc_id: r.shard for r in rows}
    assert shard[5] == shard[len(texts()) - 2]
    assert sharding.assign_shards(nothing, 4).count() == 0
    for sizes in ([5, 1, 9, 2, 2, 7, 3], [1, 1, 1, 1], [40, 1, 1]):
        cut = lambda cuts: max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes))))
        best = min(cut(c) for c in itertools.combinations_with_replacement(range(len(sizes) + 1), 2))
        groups = spark.createDataFrame(list(enumerate(sizes)), "atom int, size long")
        loads = sharding.contiguous_shards(groups, 3).join(groups, "atom").groupBy("shard").agg(F.sum("size").alias("n"))
        assert loads.agg(F.max("n")).first()[0] == best


def test_views_label_documents_of_every_source(spark, nothing):
    n = 3000
    rows = [(i, "a" * (2 + i % 5), "en", "rare" if i in (17, 2999) else "common", 0) for i in range(n)]
    pages = spark.createDataFrame([*rows, (None, None, None, None, None)], SCHEMA)
    sure = cotraining.View(np.zeros(cotraining.TEXT_FEATURES, np.float32), 5.0)
    length = cotraining.View(np.eye(8 + 2 * cotraining._HASHED)[0].astype(np.float32), 4.0)
    known = spark.createDataFrame([(17, 1)], "doc_id long, quality int")
    got = cotraining.surest(pages, known, (sure, length), [np.array([1.0, 0.0])] * 2, 3).collect()
    for view in ("text", "page"):
        ids = [r.doc_id for r in got if r.view == view]
        assert len(ids) == 3 and 2999 in ids and 17 not in ids
    assert cotraining.surest(nothing, known, (sure, length), [np.array([1.0, 0.0])] * 2, 3).count() == 0


@pytest.mark.parametrize("shards", [3, 7])
def test_shard_capacity_is_the_smallest_for_single_groups(spark, monkeypatch, shards):
    monkeypatch.setattr(sharding, "FIRST_BITS", 3)
    monkeypatch.setattr(sharding, "MORE_BITS", 2)
    rng = random.Random(shards)
    rows = [(i, f"{i // 2} " + "x" * rng.choice([1, 5, 40, 300]), None, None, 0) for i in range(150)]
    table = spark.createDataFrame(rows, SCHEMA)
    groups = table.groupBy(F.xxhash64("text").alias("hash")).agg(F.sum(F.length("text") + 1)).orderBy("hash").collect()
    sizes = [r[1] for r in groups]

    def needed(capacity):
        n, load = 1, 0
        for size in sizes:
            n, load = (n, load + size) if load + size <= capacity else (n + 1, size)
        return n

    best = next(c for c in range(max(sizes), sum(sizes) + 1) if needed(c) <= shards)
    loads = sharding.assign_shards(table, shards).groupBy("shard").agg(F.sum("size").alias("n")).collect()
    assert len(loads) <= shards and max(r.n for r in loads) == best


def test_many_links_and_tokens_are_scanned_quickly():
    text = "https://host.example/ab aB3aB3aB3aB3aB3aB3aB3 " * 50_000  # made up for the test
    started = time.monotonic()
    assert len(secrets.text_spans(text, 400)) == 100_000
    assert time.monotonic() - started < 20


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.integers(-9, 9, 8)]) for i in range(200)] + [(200, None), (201, [0.0] * 8)]
    vectors = spark.createDataFrame(rows, "id long, v array<double>")
    got = nearest.top_k(vectors, vectors.where("id % 50 = 0"), 5).collect()
    usable = {i: np.array(v) for i, v in rows if v}
    want = {(q, n + 1, j, -s) for q in usable if q % 50 == 0 for n, (s, j) in enumerate(
        sorted((-int(usable[q] @ v), j) for j, v in usable.items() if j != q)[:5])}
    assert {tuple(r) for r in got} == want


def test_trigram_model_is_normalised(docs, nothing, tmp_path):
    spark, path = docs.sparkSession, str(tmp_path / "counted")
    perplexity.count_sequences(docs).write.parquet(path)
    counted = {r["code"] for r in spark.read.parquet(path).collect()}
    contexts = [0, int.from_bytes(b" w1"), int.from_bytes(b"5 w1"), 0x7F7F]
    codes = [(c << 8) + b for c in contexts for b in range(256)]
    spark.createDataFrame([(c, 0, 0) for c in codes if c not in counted], "code long, times long, n long").coalesce(
        1).write.mode("append").parquet(path)
    scored = perplexity.probabilities(spark.read.parquet(path))
    sums = {r[0]: r[1] for r in scored.groupBy(F.shiftright("code", 8)).agg(F.sum("chance")).collect()}
    for context in contexts:
        assert math.isclose(sums[context], 1, rel_tol=1e-4)
    measured = perplexity.judge(perplexity.measure(docs, perplexity.fit_model(docs)))
    assert measured.count() == len(texts())
    assert perplexity.judge(perplexity.measure(nothing, perplexity.fit_model(nothing))).count() == 0


def test_language_model_learns_long_sequences_of_good_texts_only(spark):
    good = " ".join(f"{a}{b}" for a in "abcdefgh" for b in "ijklmnop")
    rows = [(0, good, "en", "s", 0), (1, "wxyz " * 40, "en", "s", 0), (2, None, "en", "s", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    n = {r["code"]: r["n"] for r in perplexity.count_sequences(docs).collect()}
    assert n[int.from_bytes(b"ai aj")] == 1
    assert n[int.from_bytes(b"wxyz ")] == 0
    model = perplexity.fit_model(docs)
    sent, joined = ({r["doc_id"]: r["log_perplexity"] for r in perplexity.measure(docs, model, sent_sequences=most).collect()}
                    for most in (1 << 20, 5))
    assert sent[2] is None and joined[2] is None
    assert all(math.isclose(sent[i], joined[i], rel_tol=1e-6) for i in (0, 1))
    assert sent[0] < sent[1]


def test_repeats_within_a_text():
    text = "a b c d e f\na b c d e\na b c d e f\n\n"
    n_words, chars, symbols, lines, repeated = (int(c[0]) for c in perplexity.text_statistics(pa.array([text])))
    assert (n_words, chars, symbols, lines, repeated) == (17, 17, 0, 1, 17)
