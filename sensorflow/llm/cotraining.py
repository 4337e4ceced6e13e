"""Quality classifier trained by two views that teach each other.

One view reads the text, as relative frequencies of byte trigrams; the other
sees only the page's metadata: language, source, size, line structure and the
make-up of its characters.  Both start from the labelled documents.  In every
round, both score all unlabelled documents, and each labels those that it is
surest of for the other: the surest of every language, source and verdict first.
Each view's scores are then calibrated to probabilities on labelled documents
that were left out of its fit, the two are weighed against each other, and all
documents are scored.

Only the labelled documents are sampled: up to ``most_rows`` of them, those that
come first by a hash of their id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm import words
from sensorflow.llm.perplexity import sums_by_row

TEXT_FEATURES = 2048
_HASHED = 32
#: Text that is worked on at a time; its arrays take about thirty times as much.
_SLICE_BYTES = 1 << 20
#: Groups of characters whose shares describe a page.
_GROUPS = np.zeros((5, 256), dtype=bool)
_GROUPS[0, ord("A"):ord("Z") + 1] = True
_GROUPS[1, ord("0"):ord("9") + 1] = True
_GROUPS[2, [c for c in range(33, 127) if not chr(c).isalnum()]] = True
_GROUPS[3, 128:] = True
_GROUPS[4] = words.WORD_BREAK


def trigram_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code of every byte with the two before it (0 before a text), and each row's start."""
    data, offsets = words.text_buffer(texts)
    padded = np.concatenate((np.zeros(2, np.int32), data.astype(np.int32)))
    before, last = padded[:-2].copy(), padded[1:-1].copy()
    starts = offsets[:-1][np.diff(offsets) > 0]
    before[np.minimum(starts + 1, len(data) - 1)] = 0
    before[starts] = last[starts] = 0
    return (before << 16) | (last << 8) | padded[2:], offsets


def text_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature number of every byte's trigram, and each row's start."""
    codes, offsets = trigram_codes(texts)
    return ((codes.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(21)).astype(np.int32), offsets


def page_features(texts: pa.Array, langs: list, sources: list) -> np.ndarray:
    """One row of metadata features for each page."""
    data, offsets = words.text_buffer(texts)
    size = np.diff(offsets)
    per = np.maximum(size, 1)
    lines = sums_by_row(data == 10, offsets) + 1
    shares = [np.sqrt(sums_by_row(group[data], offsets) / per) for group in _GROUPS]
    columns = np.stack([np.log1p(size), np.log(lines), np.log1p(size / lines), *shares], axis=1)
    hashed = np.zeros((len(size), 2 * _HASHED))
    for at, names in enumerate((langs, sources)):
        column = pa.array([str(n or "") for n in names], pa.string())
        data, ends = words.text_buffer(column)
        codes = np.where(np.diff(ends) > 0, words.hash_spans(data, ends[:-1], ends[1:]) if len(data) else 0, 0)
        hashed[np.arange(len(size)), at * _HASHED + (codes % np.uint64(_HASHED)).astype(np.int64)] = 1
    return np.concatenate((columns, hashed), axis=1)


class View(NamedTuple):
    """Linear score of standardised features."""
    weights: np.ndarray
    bias: float


class Classifier(NamedTuple):
    text: View
    page: View
    mix: np.ndarray  # weights of both calibrated views and a constant
    threshold: float


def _fit_view(features: np.ndarray, good: np.ndarray, strength: float) -> tuple[View, np.ndarray]:
    """Ridge fit; also the score that each row gets from a fit without it."""
    middle, spread = features.mean(0), features.std(0) + 1e-4 * (features.std() + 1e-9)
    scaled = ((features - middle) / spread).astype(np.float32)
    target = np.where(good, 1.0, -1.0)
    weight = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum())) * len(good)
    root = np.sqrt(weight).astype(np.float32)
    rows = np.concatenate((scaled, np.ones((len(good), 1), np.float32)), axis=1) * root[:, None]
    penalty = strength * scaled.shape[1]
    few = len(rows) < rows.shape[1]
    gram = (rows @ rows.T if few else rows.T @ rows).astype(np.float64)
    gram[np.diag_indices_from(gram)] += penalty
    inverse = np.linalg.inv(gram)
    del gram
    if few:
        solved = rows.T @ (inverse @ (target * root))
        own = 1 - penalty * np.diag(inverse)
    else:
        solved = inverse @ (rows.T @ (target * root))
        own = np.einsum("ij,ij->i", rows @ inverse.astype(np.float32), rows)
    scores = rows @ solved / root
    left_out = target - (target - scores) / np.maximum(1 - own, 1e-6)
    weights = solved[:-1] / spread
    return View(weights.astype(np.float32), float(solved[-1] - middle @ weights)), left_out


def _logistic(columns: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, lightly held to zero."""
    rows = np.concatenate((columns, np.ones((len(good), 1))), axis=1)
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (good - p) - 0.1 * weights
        weights += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(len(weights)), slope)
    return weights


class Taught(NamedTuple):
    """Features and labels of documents that one view was surest of, for the other."""
    features: np.ndarray
    good: np.ndarray


def _fit_both(text: np.ndarray, page: np.ndarray, good: np.ndarray, taught: dict[str, Taught]
              ) -> tuple[View, View, np.ndarray]:
    """Both views, and their scores of the labelled rows by fits that left these out."""
    views, scores = [], []
    for name, own, strength in (("text", text, 0.1), ("page", page, 0.01)):
        more = taught.get(name, Taught(own[:0], np.empty(0, bool)))
        view, left_out = _fit_view(np.concatenate((own, more.features)), np.concatenate((good, more.good)), strength)
        views.append(view)
        scores.append(left_out[:len(good)])
    return *views, np.stack(scores, axis=1)


def _sample_features(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text features, page features and labels of a bounded sample of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", _SLICE_BYTES):
                buckets, offsets = text_buckets(part.column(0))
                text = [(np.bincount(buckets[a:b], minlength=TEXT_FEATURES) / max(1, b - a)).astype(np.float32).tobytes()
                        for a, b in zip(offsets[:-1], offsets[1:])]
                page = page_features(part.column(0), part.column(1).to_pylist(), part.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(text, pa.binary()), pa.array([p.tobytes() for p in page], pa.binary()), part.column(3)],
                    ["text", "page", "quality"])

    rows = docs.select("text", "lang", "source", "quality").mapInArrow(run, "text binary, page binary, quality int").toPandas()
    unpack = lambda column, kind, width: np.frombuffer(b"".join(column), kind).reshape(-1, width)
    return (unpack(rows["text"], np.float32, TEXT_FEATURES), unpack(rows["page"], np.float64, 8 + 2 * _HASHED),
            rows["quality"].to_numpy())


def _view_scores(text_view: View, page_view: View, texts: pa.Array, langs: list, sources: list
                 ) -> tuple[np.ndarray, np.ndarray]:
    buckets, offsets = text_buckets(texts)
    text = sums_by_row(text_view.weights.astype(np.float64)[buckets], offsets) / np.maximum(np.diff(offsets), 1)
    return text + text_view.bias, page_features(texts, langs, sources) @ page_view.weights + page_view.bias


def surest(docs: DataFrame, known: DataFrame, views: tuple[View, View], scales: list[np.ndarray], most: int) -> DataFrame:
    """Up to ``most`` documents without a label for each view: ``doc_id``, ``view`` and the ``quality`` that it gives.

    All documents are scored.  The surest of each language, source and verdict
    come first, then the second surest of each, and so on; documents that a
    view gives less than seven to one are not taken.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", _SLICE_BYTES):
                scores = _view_scores(*views, part.column(1), part.column(2).to_pylist(), part.column(3).to_pylist())
                for name, score, (slope, constant) in zip(("text", "page"), scores, scales):
                    logit = slope * score + constant
                    sure = np.flatnonzero(np.abs(logit) > 2)
                    kept = part.take(pa.array(sure))
                    yield pa.RecordBatch.from_arrays(
                        [kept.column(0), kept.column(2), kept.column(3), pa.array([name] * len(sure), pa.string()),
                         pa.array(logit[sure])], ["doc_id", "lang", "source", "view", "logit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text", "lang", "source").mapInArrow(
        run, f"doc_id {kind}, lang string, source string, view string, logit double")
    scored = scored.join(known.select("doc_id"), "doc_id", "left_anti").withColumn("quality", (F.col("logit") > 0).cast("int"))
    order = [F.desc(F.abs("logit")), F.asc("doc_id")]
    turn = F.row_number().over(Window.partitionBy("view", "lang", "source", "quality").orderBy(*order))
    place = F.row_number().over(Window.partitionBy("view").orderBy("turn", *order))
    return scored.withColumn("turn", turn).where(F.col("turn") <= most).withColumn("place", place).where(
        F.col("place") <= most).select("doc_id", "view", "quality")


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 2000, rounds: int = 3, exchanged: int = 200,
          keep_good: float = 0.995) -> Classifier | None:
    """Classifier from ``labels`` (``doc_id``, ``quality`` 1 or 0) of some of the documents.

    In each of the ``rounds``, a view gets ``exchanged`` more documents from the
    other than in the one before.  The threshold is at most one half, and so low
    that ``keep_good`` of the good labelled documents pass.

    Null labels are ignored.  A document with several labels counts once for
    each, and so does each row of a repeated id.  Without good and bad labelled
    documents there is no classifier.
    """
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = docs.select("doc_id").join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    text, page, quality = _sample_features(docs.join(F.broadcast(chosen.distinct()), "doc_id"))
    good = quality > 0
    if good.all() or not good.any():
        return None
    taught: dict[str, Taught] = {}
    for turn in range(1, rounds + 1):
        *views, left_out = _fit_both(text, page, good, taught)
        scales = [_logistic(scores[:, None], good) for scores in left_out.T]
        picked = surest(docs, known, tuple(views), scales, exchanged * turn).collect()
        for at, (pupil, teacher) in enumerate((("text", "page"), ("page", "text"))):
            given = [(r.doc_id, r.quality) for r in picked if r.view == teacher]
            rows = docs.sparkSession.createDataFrame(
                given, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, quality int").dropDuplicates(["doc_id"])
            *features, labelled = _sample_features(docs.join(F.broadcast(rows), "doc_id").dropDuplicates(["doc_id"]))
            taught[pupil] = Taught(features[at], labelled > 0)
    *views, left_out = _fit_both(text, page, good, taught)
    mix = _logistic(left_out, good)
    chance = 1 / (1 + np.exp(-(left_out @ mix[:2] + mix[2])))
    return Classifier(*views, mix, min(0.5, float(np.quantile(chance[good], 1 - keep_good))))


def score_batch(model: Classifier | None, texts: pa.Array, langs: list, sources: list) -> list[np.ndarray]:
    """Both views' scores, the chance of good quality and the verdict for each document."""
    if model is None:
        even = np.full(len(texts), np.nan)
        return [even, even, np.full(len(texts), 1.0), np.full(len(texts), True)]
    text, page = _view_scores(model.text, model.page, texts, langs, sources)
    chance = 1 / (1 + np.exp(-np.clip(model.mix[0] * text + model.mix[1] * page + model.mix[2], -50, 50)))
    return [text, page, chance, chance >= model.threshold]


def score(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """Every document's ``doc_id``, ``text_score``, ``page_score``, ``quality`` (a probability) and ``kept``.

    Null and empty texts are scored by their metadata and the text view's bias.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", _SLICE_BYTES):
                scores = score_batch(model, part.column(1), part.column(2).to_pylist(), part.column(3).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, scores)],
                                                 ["doc_id", "text_score", "page_score", "quality", "kept"])

    rows = docs.select("doc_id", "text", "lang", "source")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                "text_score double, page_score double, quality double, kept boolean")


def keep_good(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    text, lang, source = (docs.columns.index(c) for c in ("text", "lang", "source"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", _SLICE_BYTES):
                kept = score_batch(model, part.column(text), part.column(lang).to_pylist(),
                                   part.column(source).to_pylist())[3]
                yield part.filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents by the labels of some."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score(docs, train(docs, spark.read.parquet(f"{root}/labels.parquet")))
