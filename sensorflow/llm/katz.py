"""Language-model scores of whole texts by a bigram model with Katz backoff.

Every word of the training texts has its own counts, however rare it is.  Words
are numbered by falling count, so the count of a word follows from its number
and a short table of counts.  The numbers of the most frequent words go to every
task; a block of documents looks up those of its other words by a join.

Counts up to ``DISCOUNTED`` are reduced by Good-Turing; what that frees in a
context goes to the words not seen there, in proportion to their unigram
probability, so that the probabilities after every context add up to one.

Bigrams are counted in parts.  A block sends each part the bigrams that it holds,
each once, and gets back how often all training texts have them.  All bigrams of
a context lie in one part, unless the context alone would fill it.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import words
from sensorflow.session import new_work_dir

SENT_WORDS = 1 << 17
DISCOUNTED = 5
TOKENS_PER_PART = 2_000_000
BLOCK_BYTES = 8 << 20

#: A block is one long row, so files are cut after every few rows.
BLOCK_FILES = {"compression": "zstd", "parquet.block.size": str(16 << 20), "parquet.block.size.row.check.min": "1",
               "parquet.page.size.row.check.min": "1"}
HASHED = "block long, ids array<long>, learned array<boolean>, sizes array<int>, tokens binary, rare array<long>"
PAIRED = ("block long, part int, keys binary, times binary, ids array<long>, learned array<boolean>, sizes array<int>, "
          "tokens binary")
ANSWERS = "block long, part int, counts binary, followers binary"
#: Of a context: how many words follow it once, twice, ... and their unigram probability.
FOLLOWERS = [*(f"n{r}" for r in range(1, DISCOUNTED + 2)), "covered"]

START, END, UNKNOWN, FIRST_WORD = 0, 1, 2, 3
ALL_CONTEXTS = -1
_SHIFT = 32  # bits of a word's number in a bigram; the context's number is above them
_WORD = (1 << _SHIFT) - 1


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, all lowest bytes first, with their number before them."""
    data = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    data = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of steps whose results are written."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


class Vocabulary(NamedTuple):
    """Counts by word number: numbers from ``first[i]`` up to the next entry occur ``counts[i]`` times."""
    first: np.ndarray
    counts: np.ndarray
    tokens: int  # of the training texts, ends included
    words: int  # that differ
    part_tokens: int = TOKENS_PER_PART
    hashes: np.ndarray = np.empty(0, np.uint64)  # of the most frequent words, sorted
    numbers: np.ndarray = np.empty(0, np.int64)

    def count(self, numbers: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first, numbers, "right") - 1]

    def chance(self, numbers: np.ndarray) -> np.ndarray:
        """Probability of a number as the next token; one more than its count, so none is zero."""
        return (self.count(numbers) + 1.0) / (self.tokens + self.words + 2)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the most frequent words, and ``UNKNOWN`` for all others."""
        if not len(self.hashes):
            return np.full(len(hashes), UNKNOWN, np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], UNKNOWN)

    def is_wide(self, contexts: np.ndarray) -> np.ndarray:
        """Whether a context alone would fill a part."""
        return self.count(contexts) > self.part_tokens

    def by_part(self, bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order of sorted bigrams by part, and where each part begins in it."""
        contexts, parts = bigrams >> _SHIFT, max(1, -(-self.tokens // self.part_tokens))
        spread = np.where(self.is_wide(contexts), bigrams, contexts)
        part = (words.mix(spread.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        return order, np.searchsorted(part[order], np.arange(parts + 1))


def count_words(docs: DataFrame) -> DataFrame:
    """``hash`` and ``n`` of every word of ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", 12 << 20):
                ranked = np.sort(words.word_hashes(part.column(0))[0])
                first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ranked[first].view(np.int64)), pa.array(np.diff(np.append(first, len(ranked))))],
                    ["hash", "n"])

    return docs.select("text").mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def number_words(counted: DataFrame, parts: int, path: str) -> DataFrame:
    """``hash``, ``n`` and ``number`` of every word, numbered without gaps by falling count."""
    order = F.desc("n"), F.asc("hash")
    counted.repartitionByRange(parts, *order).sortWithinPartitions(*order).select(
        "hash", "n", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    ranked = counted.sparkSession.read.schema("hash long, n long, part int, row long").parquet(path)
    sizes = {r.part: r["count"] for r in ranked.groupBy("part").count().collect()}
    before = np.cumsum([FIRST_WORD, *(sizes.get(p, 0) for p in range(max(sizes, default=0)))]).tolist()
    in_part = F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    return ranked.select("hash", "n", (F.get(F.lit(before), F.col("part")) + in_part).alias("number"))


def read_vocabulary(numbered: DataFrame, documents: int) -> Vocabulary:
    """How many words have each count, as a table by number; every document adds one start and one end."""
    having = sorted(((r.n, r["count"]) for r in numbered.groupBy("n").count().collect()), reverse=True)
    counts, sizes = np.array(having, np.int64).reshape(-1, 2).T
    if sizes.sum() >= 1 << (_SHIFT - 1):
        raise ValueError("more different words than a bigram's number can tell apart")
    first = np.cumsum([FIRST_WORD, *sizes])[:len(sizes)]
    sent = numbered.where(F.col("number") < FIRST_WORD + SENT_WORDS).select("hash", "number").toPandas()
    hashes = sent["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Vocabulary(np.concatenate(([START, END, UNKNOWN], first)), np.concatenate(([documents, documents, 0], counts)),
                      int(counts @ sizes) + documents, int(sizes.sum()), TOKENS_PER_PART, hashes[order],
                      sent["number"].to_numpy(np.int64)[order])


def hash_texts(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Blocks of documents with a number for every word, or -1 less its place among the block's ``rare`` hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, block = Vocabulary(*vocabulary.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in words.slices(batch, "text", BLOCK_BYTES):
                hashes, first = words.word_hashes(piece.column(2))
                tokens = known.number(hashes)
                rare = tokens == UNKNOWN
                distinct, place = np.unique(hashes[rare], return_inverse=True)
                tokens[rare] = -1 - place
                values = [block, piece.column(0).to_numpy(zero_copy_only=False).astype(np.int64),
                          piece.column(1).to_numpy(zero_copy_only=False).astype(bool), np.diff(first).astype(np.int32),
                          pack(tokens.astype(np.int32)), distinct.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], [c.split()[0] for c in HASHED.split(", ")])
                block += 1

    return docs.select("doc_id", "learned", "text").mapInArrow(run, HASHED)


def distinct_bigrams(tokens: np.ndarray, sizes: np.ndarray, learned: np.ndarray,
                     known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """A block's sorted bigrams, and the place of every token's bigram among them.

    Documents that are not learned from may hold unseen bigrams.  For these
    there are also their contexts, as bigrams with ``START``, unless wide.
    """
    before = np.concatenate(([START], tokens[:-1]))
    before[np.cumsum(sizes)[:-1]] = START
    contexts = np.unique(before[~np.repeat(learned, sizes)])
    bigrams, places = np.unique(np.concatenate(((before << _SHIFT) | tokens, contexts[~known.is_wide(contexts)] << _SHIFT)),
                                return_inverse=True)
    return bigrams, places[:len(tokens)]


def _documents(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, whether learned from, sizes and tokens of a block."""
    ids, learned, sizes = (texts[c].combine_chunks().values.to_numpy(zero_copy_only=False) for c in ("ids", "learned", "sizes"))
    return ids, learned.astype(bool), sizes, unpack(texts["tokens"][0].as_py(), np.int32).astype(np.int64)


def pair_words(blocks: DataFrame, numbered: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Blocks with the numbers of all tokens, an end after each text, and what they ask the parts.

    A block has one row without a part, for its documents, and one for every
    part that holds any of its bigrams: these as ``keys``, each once, and the
    ``times`` they occur in documents to learn from.
    """
    def pair(texts: pa.Table, found: pa.Table) -> pa.Table:
        known = Vocabulary(*vocabulary.value)
        ids, learned, sizes, tokens = _documents(texts)
        numbers = np.full(-tokens.min(initial=-1), UNKNOWN, np.int64)
        numbers[found["place"].to_numpy()] = found["number"].to_numpy()
        tokens = np.insert(np.where(tokens < 0, numbers[np.maximum(-1 - tokens, 0)], tokens), np.cumsum(sizes), END)
        sizes = sizes + 1
        bigrams, places = distinct_bigrams(tokens, sizes, learned, known)
        times = np.bincount(places, np.repeat(learned, sizes), len(bigrams)).astype(np.int32)
        order, starts = known.by_part(bigrams)
        held = np.flatnonzero(np.diff(starts))
        rows = [order[starts[p]:starts[p + 1]] for p in held]
        block, none = texts["block"][0].as_py(), [None] * len(held)
        columns = [[block] * (len(held) + 1), pa.array([*held.tolist(), None], pa.int32()),
                   [*(pack(np.diff(bigrams[r], prepend=0)) for r in rows), None], [*(pack(times[r]) for r in rows), None],
                   *([*none, v] for v in (ids, learned, sizes.astype(np.int32), pack(tokens.astype(np.int32))))]
        return pa.table(dict(zip((c.split()[0] for c in PAIRED.split(", ")), columns)))

    asked = blocks.select(F.col("block").alias("asker"), F.posexplode("rare").alias("place", "hash"))
    found = asked.join(numbered, "hash").select("asker", "place", "number")
    return blocks.drop("rare").groupBy("block").cogroup(found.groupBy("asker")).applyInArrow(pair, PAIRED)


def count_bigrams(asked: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Answer every row of ``keys`` with their ``counts`` in all training texts.

    Counts are negative if nothing follows their context ``DISCOUNTED`` times or
    less.  ``followers`` has a row for every context asked for.  Each part adds
    a row without a block, with the followers of wide contexts and of all.
    """
    def answer(asked: pa.Table) -> pa.Table:
        known = Vocabulary(*vocabulary.value)
        keys = [np.cumsum(unpack(k, np.int64)) for k in asked["keys"].to_pylist()]
        times = np.concatenate([unpack(t, np.int32) for t in asked["times"].to_pylist()])
        bigrams, places = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(places, times, len(bigrams)).astype(np.int64)
        contexts, of = np.unique(bigrams >> _SHIFT, return_inverse=True)
        followers = np.column_stack([*(np.bincount(of, n == r, len(contexts)) for r in range(1, DISCOUNTED + 2)),
                                     np.bincount(of, np.where(n > 0, known.chance(bigrams & _WORD), 0), len(contexts))])
        wide = known.is_wide(contexts)
        undiscounted = ~wide & ~followers[:, :DISCOUNTED].any(axis=1)
        n = np.where(undiscounted[of], -n, n)
        left = (bigrams & _WORD) == START
        places = np.split(places, np.cumsum([len(k) for k in keys])[:-1])
        total = np.column_stack((np.append(contexts[wide], ALL_CONTEXTS), np.vstack((followers[wide], followers.sum(axis=0)))))
        return pa.table({
            "block": pa.array([*asked["block"].to_pylist(), None], pa.int64()),
            "part": pa.array([asked["part"][0].as_py()] * (len(keys) + 1), pa.int32()),
            "counts": pa.array([*(pack(n[p]) for p in places), None], pa.binary()),
            "followers": pa.array([*(pack(followers[of[p[left[p]]]].ravel()) for p in places), pack(total.ravel())], pa.binary())})

    return asked.groupBy("part").applyInArrow(answer, ANSWERS)


def sum_followers(answers: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The wide contexts, sorted, after ``ALL_CONTEXTS``; and the followers of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                columns = unpack(packed, np.float64).reshape(-1, len(FOLLOWERS) + 1).T
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["context", *FOLLOWERS])

    rows = answers.where("block is null").select("followers").mapInArrow(
        run, ", ".join(f"{c} double" for c in ("context", *FOLLOWERS)))
    summed = rows.groupBy("context").agg(*(F.sum(c).alias(c) for c in FOLLOWERS)).toPandas().sort_values("context")
    return summed["context"].to_numpy(np.int64), summed[FOLLOWERS].to_numpy(np.float64)


def good_turing(how_many: dict[int, int]) -> np.ndarray:
    """What remains of a count of 0 to ``DISCOUNTED`` and of any above it; ``how_many`` bigrams have each count."""
    n = [how_many.get(r, 0) for r in range(DISCOUNTED + 2)]
    keep = np.ones(DISCOUNTED + 2)
    usual = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        share = ((r + 1) * n[r + 1] / (r * n[r]) - usual) / (1 - usual) if n[r] and usual < 1 else 0.0
        keep[r] = share if 0 < share < 1 else (r - 0.5) / r
    return keep


def unseen_weight(total: np.ndarray, followers: np.ndarray, keep: np.ndarray) -> np.ndarray:
    """What contexts leave to unseen words, so that the probabilities after each add up to one."""
    freed = followers[:, :DISCOUNTED] @ (np.arange(1, DISCOUNTED + 1) * (1 - keep[1:-1]))
    share = np.where(freed > 0, freed / np.maximum(total, 1), 1 / (total + 1))
    return np.where(total > 0, share / (1 - followers[:, -1]), 1.0)


def score_blocks(texts: DataFrame, answers: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Per document of the blocks: ``n_tokens``, ``n_known``, ``base`` (log10 of counts plus one) and ``score``."""
    contexts, followers = sum_followers(answers)
    keep = good_turing(dict(enumerate(followers[0, :-1].astype(int).tolist(), 1)) if len(contexts) else {})
    sent = texts.sparkSession.sparkContext.broadcast((contexts[1:], followers[1:]))

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        known, (contexts, followers) = Vocabulary(*vocabulary.value), sent.value
        ids, learned, sizes, tokens = _documents(texts)
        bigrams, places = distinct_bigrams(tokens, sizes, learned, known)
        order, answers = known.by_part(bigrams)[0], answers.sort_by("part")
        n = np.empty(len(bigrams), np.int64)
        n[order] = np.concatenate([unpack(c, np.int64) for c in answers["counts"].to_pylist()])
        context, word = bigrams >> _SHIFT, bigrams & _WORD
        total, wide, left = known.count(context), known.is_wide(context), word == START
        more = n < 0
        more[wide] = ~followers[:, :DISCOUNTED].any(axis=1)[np.searchsorted(contexts, context[wide])]
        # Bigrams are in order, so what a context leaves to unseen words comes right before its words.
        weight = np.ones(len(bigrams))
        asked = order[left[order]]
        weight[asked] = unseen_weight(total[asked], np.concatenate([
            unpack(f, np.float64).reshape(-1, len(FOLLOWERS)) for f in answers["followers"].to_pylist()]), keep)
        weight = weight[np.maximum.accumulate(np.where(left, np.arange(len(left)), 0))]
        weight[wide] = unseen_weight(known.count(contexts), followers, keep)[np.searchsorted(contexts, context[wide])]
        n = np.abs(n)
        share = np.where(n > 0, n * keep[np.minimum(n, DISCOUNTED + 1)] / np.maximum(total + more, 1),
                         weight * known.chance(word))
        row, counts = np.repeat(np.arange(len(ids)), sizes), known.count(tokens)
        return pa.table({"doc_id": ids, "n_tokens": sizes.astype(np.int64),
                         "n_known": np.bincount(row, counts > 0, len(ids)).astype(np.int64),
                         "base": np.bincount(row, np.log10(counts + 1.0), len(ids)),
                         "score": np.bincount(row, np.log10(share)[places], len(ids))})

    return texts.groupBy("block").cogroup(answers.where("block is not null").select(
        F.col("block").alias("asker"), "part", "counts", "followers").groupBy("asker")).applyInArrow(
        add_up, "doc_id long, n_tokens long, n_known long, base double, score double")


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every document by a model of those for which ``training`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and an end), ``n_known``,
    ``train_tokens``, ``base_score`` (add-one unigrams) and ``score``, both
    log10 probabilities.  Null and empty texts consist of the end; rows that
    repeat an id are scored as one document; words that no training text has
    count as one unknown word.
    """
    spark, root = docs.sparkSession, new_work_dir(docs.sparkSession, "katz")

    def stored(rows: DataFrame, name: str, **options: str) -> DataFrame:
        rows.write.options(**options).parquet(f"{root}/{name}")
        _free_shuffles(spark)
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    def delete(name: str) -> None:
        """Remove a table stored above that no later step reads."""
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}")
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn(
        "learned", F.coalesce(training, F.lit(False)))
    learned = docs.where("learned")
    counted = stored(count_words(learned), "counted")
    tokens, documents = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0], learned.count()
    numbered = number_words(counted, max(1, -(-tokens // TOKENS_PER_PART)), f"{root}/words")
    delete("counted")
    known = read_vocabulary(numbered, documents)
    vocabulary = spark.sparkContext.broadcast(tuple(known))
    hashed = stored(hash_texts(docs, vocabulary), "hashed", **BLOCK_FILES)
    paired = stored(pair_words(hashed, numbered, vocabulary), "paired", **BLOCK_FILES)
    delete("hashed")
    asked = paired.where("part is not null").select("block", "part", "keys", "times")
    answers = stored(count_bigrams(asked, vocabulary), "answers", compression="zstd")
    texts = paired.where("part is null").select("block", "ids", "learned", "sizes", "tokens")
    return score_blocks(texts, answers, vocabulary).groupBy("doc_id").agg(
        *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score"))).select(
        "doc_id", "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(
            known.tokens + known.words + (documents > 0) + 1)))).alias("base_score"), "score")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model that has not seen one in seven of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_texts(spark.read.parquet(f"{root}/documents.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
