"""Quality rules: word and line statistics of whole texts, and perplexity bands per language.

The language model is a modified Kneser-Ney model of five bytes in a row, learned
from the documents that pass the plain rules.  It is a table with the probability
of every such sequence that occurs in any document, so it grows with the texts.
The most frequent sequences go to every task; the others are looked up by a join.

A document is rejected if its perplexity lies outside its language's band.  The
band is set from all documents of the language: the median of their log
perplexity, and ``width`` times their usual distance from it, on either side.
Short texts scatter more, so their distance is judged by their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm import words
from sensorflow.operators.enrich import sized_for_broadcast
from sensorflow.session import new_work_dir
from sensorflow.settings import BROADCAST_MAX_ROWS

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_INNER_BYTE = (np.arange(256) & 0xC0) == 0x80  # UTF-8 bytes that do not start a character
_SPACES = " \t\n\v\f\r"
REPEAT_WINDOW = 5
ORDER = 5  # bytes in a row
SENT_SEQUENCES = 1 << 20
_SLICE_BYTES = 4 << 20

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def sums_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each row's part of ``values``."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[offsets[1:]] - total[offsets[:-1]]


def repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per row, the words that lie in a window of words found twice or more in the row."""
    n, size = len(hashes), REPEAT_WINDOW
    if n < size:
        return np.zeros(len(first) - 1, np.int64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    window = row[:n - size + 1].astype(np.uint64)
    for step in range(size):
        window = words.combine(window, hashes[step:n - size + 1 + step])
    places = np.flatnonzero(row[:n - size + 1] == row[size - 1:])
    order = np.argsort(window[places])
    ranked = window[places][order]
    same = ranked[1:] == ranked[:-1]
    twice = places[order[np.append(same, False) | np.append(False, same)]]
    inside = np.zeros(n + 1, np.int64)
    np.add.at(inside, twice, 1)
    np.add.at(inside, twice + size, -1)
    return sums_by_row(np.cumsum(inside[:-1]) > 0, first)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """The columns of ``STATISTICS`` for each text; nulls are empty texts."""
    data, offsets = words.text_buffer(texts)
    starts, ends, first = words.word_spans(data, offsets)
    hashes = words.hash_spans(data, starts, ends, words.EXACT_CODES)
    return [np.diff(first), sums_by_row(~words.WORD_BREAK[data] & ~_INNER_BYTE[data], offsets),
            sums_by_row(_SYMBOL[data], offsets),
            np.array([repeated_lines(t or "") for t in texts.to_pylist()], np.int64),
            repeated_words(hashes, first)]


def rules_failed(n_words: np.ndarray | Column, n_repeat_words: np.ndarray | Column) -> np.ndarray | Column:
    """Too few words, or more than a fifth of them repeated in longer passages."""
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def byte_sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code of every byte with those before it (0 before a text), and each row's start."""
    data, offsets = words.text_buffer(texts)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    codes = data.astype(np.int64)
    for back in range(1, ORDER):
        codes[back:] |= np.where(place[back:] >= back, data[:-back], 0).astype(np.int64) << (8 * back)
    return codes, offsets


def count_sequences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every byte sequence of all texts: ``code``, ``times`` it occurs, and ``n`` of these in texts that pass the plain rules."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", _SLICE_BYTES):
                data, offsets = words.text_buffer(part.column(0))
                starts, ends, first = words.word_spans(data, offsets)
                repeated = repeated_words(words.hash_spans(data, starts, ends, words.EXACT_CODES), first)
                learned = np.repeat(~rules_failed(np.diff(first), repeated), np.diff(offsets))
                codes = np.sort((byte_sequences(part.column(0))[0] << 1) | learned)
                at = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
                times, codes = np.diff(np.append(at, len(codes))), codes[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes >> 1), pa.array(times), pa.array(times * (codes & 1))], ["code", "times", "n"])

    return docs.select(F.col(text).alias("text")).mapInArrow(run, "code long, times long, n long").groupBy("code").agg(
        F.sum("times").alias("times"), F.sum("n").alias("n"))


def _discounts(how_many: dict[int, int]) -> list[float]:
    """Discounts for counts of 0, 1, 2 and 3 or more; ``how_many`` sequences have each count."""
    n1, n2, n3, n4 = (max(1, how_many.get(r, 0)) for r in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3],
                   [0, 0.1, 0.1, 0.1], [0, 0.9, 1.8, 2.7]).tolist()


def probabilities(counted: DataFrame) -> DataFrame:
    """Add the ``chance`` of a sequence's last byte after the others to every ``code`` with its count ``n``, also of 0.

    A shorter sequence counts by how many different bytes it follows.  What
    discounts free after a context is shared out by the context without its
    first byte.
    """
    spark, path = counted.sparkSession, new_work_dir(counted.sparkSession, "shorter-sequences")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{path}/{name}")

    levels = [counted]
    for size in range(ORDER - 1, 0, -1):
        end = F.col("code").bitwiseAND(F.lit((1 << 8 * size) - 1))
        levels.append(stored(levels[-1].groupBy(end.alias("code")).agg(F.count_if(F.col("n") > 0).alias("n")), f"n-{size}"))
    shorter = None
    for size, level in enumerate(reversed(levels), 1):
        kept = _discounts({r["n"]: r["count"] for r in level.where("n between 1 and 4").groupBy("n").count().collect()})
        cut = F.get(F.lit(kept), F.least("n", F.lit(3)).cast("int"))
        context = Window.partitionBy(F.shiftright("code", 8))
        level = level.withColumns({"cut": cut, "total": F.sum("n").over(context), "freed": F.sum(cut).over(context)})
        if shorter is None:
            level = level.withColumn("lower", F.lit(1 / 256))
        else:
            level = level.withColumn("end", F.col("code").bitwiseAND(F.lit((1 << 8 * (size - 1)) - 1))).join(shorter, "end")
        chance = F.when(F.col("total") > 0, (F.col("n") - F.col("cut") + F.col("freed") * F.col("lower")) / F.col("total"))
        level = level.withColumn("chance", F.coalesce(chance, "lower"))
        if size < ORDER:
            shorter = stored(level.select(F.col("code").alias("end"), F.col("chance").alias("lower")), f"chance-{size}")
    return level.select(*counted.columns, "chance")


def fit_model(docs: DataFrame, text: str = "text") -> DataFrame:
    """The language model: ``code``, ``times`` and ``bits`` (log2 probability) of every byte sequence in the texts."""
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "byte-sequences")
    count_sequences(docs, text).write.parquet(f"{path}/counted")
    probabilities(spark.read.parquet(f"{path}/counted")).select(
        "code", "times", F.log2("chance").cast("float").alias("bits")).write.parquet(f"{path}/model")
    return spark.read.parquet(f"{path}/model")


def measure(docs: DataFrame, model: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
            sent_sequences: int = SENT_SEQUENCES) -> DataFrame:
    """Per document its statistics and ``log_perplexity``, in bits a byte (null without text).

    ``model`` must be fitted on texts that include these.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "measured-texts")
    frequent = model.orderBy(F.desc("times"), "code").limit(sent_sequences).select("code", "bits").toArrow().sort_by("code")
    sent = spark.sparkContext.broadcast((frequent["code"].to_numpy(), frequent["bits"].to_numpy()))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(lang), F.lit("")).alias("lang"),
                       F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, bits = sent.value
        for batch in batches:
            for part in words.slices(batch, "text", _SLICE_BYTES):
                codes, offsets = byte_sequences(part.column(2))
                at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                found = known[at] == codes if len(known) else np.zeros(len(codes), bool)
                value = np.where(found, bits[at].astype(np.float64), 0) if len(known) else np.zeros(len(codes))
                ends = np.cumsum(sums_by_row(~found, offsets))
                others = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), codes[~found])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], *(pa.array(c, pa.int64()) for c in text_statistics(part.column(2))),
                     pa.array(np.diff(offsets)), pa.array(sums_by_row(value, offsets), pa.float64()), others],
                    ["doc_id", "lang", *(c.split()[0] for c in STATISTICS.split(", ")), "size", "bits", "others"])

    rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang string, {STATISTICS}, "
                         "size long, bits double, others array<long>").withColumn(
        "row", F.monotonically_increasing_id()).write.parquet(path)
    measured = spark.read.parquet(path)
    looked_up = measured.select("row", F.explode("others").alias("code")).join(model, "code").groupBy("row").agg(
        F.sum("bits").alias("more"))
    bits = F.col("bits") + F.coalesce("more", F.lit(0.0))
    return measured.drop("others").join(looked_up, "row", "left").withColumn(
        "log_perplexity", F.when(F.col("size") > 0, -bits / F.col("size"))).drop("row", "size", "bits", "more")


def judge(measured: DataFrame, width: float = 1.5, full_length: int = 64) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    ``width`` is the distance of a band's ends from the quartiles, in quartile
    distances.  Texts under ``full_length`` words count as nearer to the median.
    """
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000)
    bands = measured.groupBy("lang").agg(quartiles.alias("q")).select(
        "lang", F.col("q")[1].alias("middle"),
        (F.col("q")[0] - width * (F.col("q")[2] - F.col("q")[0])).alias("lower"),
        (F.col("q")[2] + width * (F.col("q")[2] - F.col("q")[0])).alias("upper"))
    shrink = F.sqrt(F.least(F.lit(1.0), F.col("n_words") / full_length))
    value = F.col("middle") + (F.col("log_perplexity") - F.col("middle")) * shrink
    failed = rules_failed(F.col("n_words"), F.col("n_repeat_words"))
    return measured.join(sized_for_broadcast(bands, BROADCAST_MAX_ROWS), "lang", "left").withColumns({
        "base_failed": failed, "kept": ~failed & F.coalesce(value.between(F.col("lower"), F.col("upper")), F.lit(False))})


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's statistics, whether it fails the plain rules, and whether it is kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return judge(measure(docs, fit_model(docs))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "log_perplexity", "lower", "upper")
