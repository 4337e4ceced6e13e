"""How far the wording of each source lies from the other sources of its language.

Terms are runs of letters A-Z, a-z and all characters beyond ASCII; only A-Z
are lower-cased.  A language keeps the terms found in ``LEAST_DOCS`` or more of
its documents.  The steps:

1. Single-pass in-memory indexing: a task reads documents until a block of text
   is full, counts its postings and hands them on as a run in term order.
2. Terms are dealt to shards by hash.  The sort within a shard merges the runs,
   spilled ones through a heap, and the merged postings are folded into the
   frequencies of each term by source; terms of too few documents are dropped.
3. Shares of two sources differ from the case "neither has the term" only for
   terms that one of them has.  The frequencies are streamed once more, and
   each term adds such corrections to the pairs of sources that it concerns.

All arithmetic is on whole numbers.  A null text, language or source counts as
empty text; repeated rows count as often as they occur; an empty table gives no
rows; a source without terms is compared like any other.  The result holds a
row for each pair of sources of a language, so the sources and their totals,
which every task gets, are few beside it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm import words
from sensorflow.session import new_work_dir

LEAST_DOCS = 3
#: Ranks kept of the terms that set a source apart.
TOP_TERMS = 200
#: Text of one block of postings.
BLOCK_BYTES = 16 << 20
_PAIRS_AT_ONCE = 1 << 20

_SPACE = ord(" ")
#: Each byte as it counts in a term, or a space.
_TERM = np.full(256, _SPACE, np.uint8)
_TERM[ord("a"):ord("z") + 1] = _TERM[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_TERM[0x80:] = np.arange(0x80, 0x100)

POSTINGS = "lang string, term string, docs long, sources array<string>, counts array<long>"
FREQUENCIES = "lang string, term string, sources array<string>, counts array<long>"
GAPS = "lang string, source string, part string, item string, value long"


def _term_codes(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different terms in order, and the text and term number of each occurrence."""
    data, offsets = words.text_buffer(texts)
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_TERM[data]))
    split = pc.ascii_split_whitespace(plain)
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    found = split.flatten().dictionary_encode()
    order = pc.array_sort_indices(found.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    code = rank[found.indices.to_numpy()]
    terms = found.dictionary.take(pa.array(order))
    if len(terms) and not terms[0].as_py():  # what lies before a leading space
        terms, text, code = terms[1:], text[code > 0], code[code > 0] - 1
    return terms, text, code


def _grouped(keys: list[np.ndarray], values: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The different combinations of ``keys`` in order, and the sum of ``values`` of each."""
    order = np.lexsort(keys[::-1])
    keys, values = [k[order] for k in keys], values[order]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    first = np.flatnonzero(new)
    return [k[first] for k in keys], np.add.reduceat(values, first) if len(first) else values


def _run_of_block(block: list[pa.RecordBatch]) -> pa.RecordBatch:
    """``POSTINGS`` of one block of documents, in order of language and term."""
    block = pa.Table.from_batches(block).combine_chunks()
    terms, text, code = _term_codes(block.column("text"))
    langs, sources = (block.column(c).combine_chunks().dictionary_encode() for c in ("lang", "source"))
    lang, source = langs.indices.to_numpy(), sources.indices.to_numpy()
    size = max(len(terms), 1)
    in_text, times = np.unique(text * size + code, return_counts=True)
    text, code = np.divmod(in_text, size)
    _, docs = _grouped([lang[text], code], np.ones(len(text), np.int64))
    (lang, code, source), counts = _grouped([lang[text], code, source[text]], times)
    return _posting_rows(langs.dictionary.take(pa.array(lang)), terms.take(pa.array(code)).cast(pa.string()),
                         lang.astype(np.int64) * size + code, docs, sources.dictionary.take(pa.array(source)), counts)


def _posting_rows(lang: pa.Array, term: pa.Array, row: np.ndarray, docs: np.ndarray, sources: pa.Array, counts: np.ndarray
                  ) -> pa.RecordBatch:
    """``POSTINGS`` from one entry for each source, of which those with the same ``row`` make up a row."""
    new = np.ones(len(row), bool)
    new[1:] = row[1:] != row[:-1]
    first = np.flatnonzero(new)
    cuts = pa.array(np.append(first, len(row)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [lang.take(pa.array(first)), term.take(pa.array(first)), pa.array(docs, pa.int64()),
         pa.ListArray.from_arrays(cuts, sources), pa.ListArray.from_arrays(cuts, pa.array(counts, pa.int64()))],
        ["lang", "term", "docs", "sources", "counts"])


def term_runs(docs: DataFrame) -> DataFrame:
    """``POSTINGS`` of all blocks of documents, each block a run in order of language and term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = [], 0
        for batch in batches:
            for part in words.slices(batch, "text"):
                block.append(part)
                held += part.nbytes
                if held >= BLOCK_BYTES:
                    yield _run_of_block(block)
                    block, held = [], 0
        if block:
            yield _run_of_block(block)

    return docs.select("lang", "source", "text").mapInArrow(run, POSTINGS)


def _folded(rows: pa.Table) -> pa.RecordBatch:
    """``POSTINGS`` in order, with one row for each language and term."""
    rows = rows.combine_chunks()
    lang, term, docs, sources, counts = (rows.column(i).combine_chunks() for i in range(5))
    new = np.ones(len(rows), bool)
    new[1:] = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(term[1:], term[:-1])).to_numpy(zero_copy_only=False)
    first, row = np.flatnonzero(new), np.cumsum(new) - 1
    own = sources.flatten().dictionary_encode()
    (row, source), counts = _grouped(
        [np.repeat(row, pc.list_value_length(sources).to_numpy()), own.indices.to_numpy()], counts.flatten().to_numpy())
    at = pa.array(first[row])
    return _posting_rows(lang.take(at), term.take(at), row, np.add.reduceat(docs.to_numpy(), first),
                         own.dictionary.take(pa.array(source)), counts)


def term_frequencies(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Each kept term's occurrences by source (``FREQUENCIES``), one row per language and term."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = lambda rows: rows.filter(pc.greater_equal(rows.column("docs"), least_docs)).select(
            ["lang", "term", "sources", "counts"])
        last = []
        for batch in batches:
            if batch.num_rows:
                rows = _folded(pa.Table.from_batches([*last, batch]))
                # The last term may go on in the next batch.
                last = [rows[-1:]]
                yield kept(rows[:-1])
        yield from map(kept, last)

    return (term_runs(docs).repartition("lang", "term").sortWithinPartitions("lang", "term")
            .mapInArrow(merge, FREQUENCIES))


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (count + 1) / total)``, in three steps of 1000 that stay within 64 bits."""
    whole, rest = np.divmod(np.asarray(count, np.int64) + 1, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + more
    return whole + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference of two shares in units of the second, rounded down."""
    return (p - q) ** 2 // q


def _summed(key: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(key, return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, place, value)
    return keys, total


def _pair_corrections(source: np.ndarray, p: np.ndarray, row_size: np.ndarray, none: np.ndarray
                      ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sums of corrections by ``source * len(none) + other``, in parts.

    ``source`` and ``p`` are the postings of all terms, term by term;
    ``row_size`` has the number of postings of each term and ``none`` every
    source's share of a term that it lacks.
    """
    n = len(none)
    # Terms that one of the two has, as if the other lacked it.
    (owner, of), times = np.unique(np.stack([source, p]), axis=1, return_counts=True)
    step = max(1, _PAIRS_AT_ONCE // n)
    for at in range(0, len(owner), step):
        s, own, many = owner[at:at + step, None], of[at:at + step, None], times[at:at + step, None]
        other, lacks = np.arange(n)[None, :], none[None, :]
        neither = none[s]
        yield _summed((s * n + other).ravel(), (many * (gap(own, lacks) - gap(neither, lacks))).ravel())
        yield _summed((other * n + s).ravel(), (many * (gap(lacks, own) - gap(lacks, neither))).ravel())
    # Terms that both have.
    row_start = np.repeat(np.cumsum(row_size) - row_size, row_size)
    partners = np.repeat(row_size, row_size)
    before = np.cumsum(partners) - partners
    at = 0
    while at < len(source):
        end = max(at + 1, int(np.searchsorted(before, before[at] + _PAIRS_AT_ONCE)))
        left = np.repeat(np.arange(at, end), partners[at:end])
        right = row_start[left] + np.arange(len(left)) - (before[left] - before[at])
        a, b = source[left], source[right]
        yield _summed(a * n + b, gap(p[left], p[right]) - gap(p[left], none[b])
                      - gap(none[a], p[right]) + gap(none[a], none[b]))
        at = end


def _language_gaps(lang: str, rows: pa.RecordBatch, totals: dict[str, int], kept_terms: int) -> Iterator[pa.RecordBatch]:
    """Gaps (``GAPS``) that a batch of frequencies of one language adds, and its terms with the greatest gaps."""
    sources = sorted(totals)
    number = {s: i for i, s in enumerate(sources)}
    names = pa.array(sources, pa.string())
    size = np.array([totals[s] for s in sources], np.int64) + kept_terms
    row_size = pc.list_value_length(rows.column("sources")).to_numpy()
    own = rows.column("sources").flatten().dictionary_encode()
    source = np.array([number[s] for s in own.dictionary.to_pylist()])[own.indices.to_numpy()]
    count = rows.column("counts").flatten().to_numpy()
    p = share(count, size[source])

    def out(part: str, source: np.ndarray, items: pa.Array, value: np.ndarray) -> pa.RecordBatch:
        n = len(value)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * n, pa.string()), names.take(pa.array(source)), pa.array([part] * n, pa.string()),
             items, pa.array(value)], ["lang", "source", "part", "item", "value"])

    for pair, value in _pair_corrections(source, p, row_size, share(np.zeros(len(size), np.int64), size)):
        one, other = np.divmod(pair, len(sources))
        apart = one != other
        yield out("pair", one[apart], names.take(pa.array(other[apart])), value[apart])

    row = np.repeat(np.arange(rows.num_rows), row_size)
    everywhere = np.add.reduceat(count, np.cumsum(row_size) - row_size)
    q = share(everywhere, sum(totals.values()) + kept_terms)[row]
    more = p > q
    source, row, value = source[more], row[more], gap(p[more], q[more])
    by_term = np.empty(rows.num_rows, np.int64)
    by_term[pc.array_sort_indices(rows.column("term")).to_numpy()] = np.arange(rows.num_rows)
    order = np.lexsort((by_term[row], -value, source))
    first = np.searchsorted(source[order], np.arange(len(sources)))
    order = order[np.arange(len(order)) - first[source[order]] < TOP_TERMS]
    yield out("term", source[order], rows.column("term").take(pa.array(row[order])), value[order])


def source_gaps(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Ranked gaps of every (``lang``, ``source``): ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` has all other sources of the language, with the gaps summed
    over all its kept terms; part ``term`` has up to ``TOP_TERMS`` terms that
    the source uses more than its language does.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    path = new_work_dir(spark, "term-frequencies")
    term_frequencies(docs, least_docs).write.parquet(path)
    frequencies = spark.read.schema(FREQUENCIES).parquet(path)
    vocabulary = frequencies.groupBy("lang").agg(F.count("*").alias("terms"))
    counted = frequencies.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("of")).groupBy(
        "lang", F.col("of.sources").alias("source")).agg(F.sum("of.counts").alias("total"))
    groups = docs.select("lang", "source").distinct().join(counted, ["lang", "source"], "left").join(
        vocabulary, "lang", "left").na.fill(0).collect()
    totals, terms = defaultdict(dict), {}
    for group in groups:
        totals[group["lang"]][group["source"]] = group["total"]
        terms[group["lang"]] = group["terms"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                rows = batch.filter(pc.equal(batch.column("lang"), lang))
                yield from _language_gaps(lang, rows, totals[lang], terms[lang])

    gaps = frequencies.mapInArrow(compare, GAPS)
    of = spark.createDataFrame(groups, "lang string, source string, total long, terms long").withColumn(
        "size", F.greatest(F.col("total") + F.col("terms"), F.lit(1))).withColumn(
        "lacks", F.expr("1 + 1000000000 div size"))
    other = of.select("lang", F.col("source").alias("item"), F.col("lacks").alias("other_lacks"))
    neither = of.join(other, "lang").where("source <> item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.expr(
            "terms * ((lacks - other_lacks) * (lacks - other_lacks) div other_lacks)").alias("value"))
    pairs = gaps.where("part = 'pair'").union(neither).groupBy("lang", "source", "part", "item").agg(
        F.sum("value").alias("value"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return pairs.union(gaps.where("part = 'term'")).withColumn("rank", F.row_number().over(best)).where(
        (F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Gaps between the sources of all documents, and the terms that set each source apart."""
    return source_gaps(spark.read.parquet(f"{root}/documents.parquet"))
