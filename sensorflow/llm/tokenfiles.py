"""Token files: documents as ids in Parquet list columns that can be read selectively.

One row per document, in ascending id order through the files: the document's
id, its token count, its metadata and the list of ids.  Ids are stored without
a dictionary as delta-encoded integers, small metadata columns with one.  Row
groups are kept small and carry page indexes, so a reader that wants some
documents, or only counts, skips the pages of all others.

Each distinct unit, a word with the space before it, is encoded once per task
and found again by its 64-bit hash: the tokenizer splits there anyway, so the
ids are those of the whole text.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorflow.llm import words
from sensorflow.session import new_work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

#: Options of Spark's Parquet writer: format version 2 gives delta encoding.
FILE_LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#ids.list.element": "false",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}

_ASCII_KIND = np.zeros(256, dtype=np.uint8)
_ASCII_KIND[:128] = 2  # signs and control characters
_ASCII_KIND[[c for c in range(128) if chr(c).isalnum()]] = 1
_ASCII_KIND[words.WORD_BREAK] = 3
#: UTF-8 bytes of the white space beyond ASCII.
_WIDE_SPACE = [int.from_bytes(c.encode()[-3:], "big")
               for c in "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))]


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    loaded = Tokenizer.from_file(path)
    loaded.encode_special_tokens = True  # their strings in a text are ordinary text
    return loaded


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where texts may be cut because no token crosses them.

    Those are text starts, white space after anything else, and signs after an
    ASCII letter or digit.
    """
    kind = _ASCII_KIND[data]
    before, here = kind[:-1], kind[1:]
    cuts = np.flatnonzero(((here == 3) & (before != 3)) | ((here == 2) & (before == 1))) + 1
    wide = cuts[(before[cuts - 1] == 0) & (cuts >= 2)].astype(np.int64)
    last = data[wide - 1].astype(np.int64) | (data[wide - 2].astype(np.int64) << 8)
    last3 = last | (data[np.maximum(wide - 3, 0)].astype(np.int64) << 16)
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[cuts] = True
    starts[wide[np.isin(last, _WIDE_SPACE) | np.isin(last3, _WIDE_SPACE)]] = False
    starts[offsets] = True
    return np.flatnonzero(starts[:-1])


class WordEncoder:
    """Encodes texts unit by unit, remembering about ``most_units`` distinct units by their hash."""

    def __init__(self, path: str, most_units: int = 1_500_000):
        self.tokenizer, self.most_units = tokenizer(path), most_units
        self.line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.forget()

    def forget(self) -> None:
        """Drop all units; ids of unit ``n`` are ``ids[ends[n]:ends[n + 1]]``, ``hashes`` are sorted."""
        self.hashes, self.numbers = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)
        # The unit last met for each value of a hash's low bits: frequent ones are found here.
        self.recent, self.recent_numbers = np.zeros(1 << 20, np.uint64), np.zeros(1 << 20, np.int64)

    def numbers_of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of every unit of a text, learning those not met before."""
        all_hashes = words.hash_spans(data, starts, ends, words.EXACT_CODES)
        place = (all_hashes & np.uint64(len(self.recent) - 1)).astype(np.int64)
        found = self.recent_numbers[place]
        missed = np.flatnonzero(self.recent[place] != all_hashes)
        hashes, first, which = np.unique(all_hashes[missed], return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[at] != hashes
        if new.any():
            raw, chosen = data.tobytes(), missed[first[new]]
            self.learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts[chosen], ends[chosen])])
        found[missed] = self.numbers[np.searchsorted(self.hashes, hashes)][which]
        self.recent[place[missed]], self.recent_numbers[place[missed]] = all_hashes[missed], found[missed]
        return found

    def encode_units(self, units: list[str], plain: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the units one after the other, and how many each has.

        Plain units are encoded as lines of one text, which saves a call for each.
        """
        if plain:
            found = np.array(self.tokenizer.encode_batch_fast(
                ["\n".join(units) + "\n"], add_special_tokens=False)[0].ids, np.int32)
            breaks = found == self.line_break
            return found[~breaks], np.diff(np.flatnonzero(breaks), prepend=-1) - 1
        each = [e.ids for e in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        return np.array([i for ids in each for i in ids], np.int32), np.array([len(ids) for ids in each])

    def learn(self, hashes: np.ndarray, units: list[str]) -> None:
        """Add new units; plain ones are a word with at most one space before it."""
        bare = [u[u[0] == " ":] for u in units]
        odd = np.array([u.split() != [u] for u in bare])
        order = np.argsort(odd, kind="stable")
        plain = len(units) - int(odd.sum())
        groups = [order[i:min(i + 2000, plain)] for i in range(0, plain, 2000)] + [order[plain:]]
        encoded = [self.encode_units([units[i] for i in group], not odd[group[0]]) for group in groups if len(group)]
        numbers = np.empty(len(units), np.int64)
        numbers[order] = np.arange(len(units)) + len(self.ends) - 1
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.numbers = np.insert(self.numbers, at, numbers)
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(np.concatenate([n for _, n in encoded]))))
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in encoded)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by the end id, and where each text's ids end."""
        if len(self.hashes) > self.most_units:
            self.forget()
        data, offsets = words.text_buffer(texts)
        starts = unit_starts(data, offsets) if len(data) else np.empty(0, np.int64)
        numbers = self.numbers_of(data, starts, np.append(starts[1:], len(data))[:len(starts)])
        begin, lengths = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        at = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.arange(at[-1]) + np.repeat(begin - at[:-1], lengths)]
        text_ends = at[np.searchsorted(starts, offsets[1:])]
        return np.insert(ids, text_ends, END_ID), text_ends + np.arange(1, len(texts) + 1)


def tokenize(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
             metadata: tuple[str, ...] = ()) -> DataFrame:
    """Every document's ``doc_id``, ``n_tokens`` (end id included), its metadata columns and ``ids``.

    Null and empty texts consist of the end id.  Repeated rows are encoded each.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *metadata)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(SparkFiles.get(name))
        for batch in batches:
            for part in words.slices(batch, "text", 4 << 20):
                ids, ends = encoder.encode(part.column(1))
                bounds = np.concatenate(([0], ends)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(bounds), pa.int32()), *part.columns[2:],
                     pa.ListArray.from_arrays(bounds, pa.array(ids, pa.int32()))],
                    ["doc_id", "n_tokens", *metadata, "ids"])

    kept = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in metadata)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens int, {kept}ids array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
                      metadata: tuple[str, ...] = ()) -> None:
    """Tokenize the documents into files under ``path``, in ascending id order through the files by name."""
    ordered = docs.select(doc_id, text, *metadata).repartitionByRange(doc_id).sortWithinPartitions(doc_id)
    tokenize(ordered, tokenizer_file, doc_id, text, metadata).write.options(**FILE_LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files; select columns and filter on ``doc_id`` to read only their pages."""
    return spark.read.parquet(path)


def token_index(files: DataFrame) -> DataFrame:
    """Per document: ``start``, the ids of all documents before it, ``n_tokens`` and a checksum of its ids.

    Offsets are summed within pieces of each file's rows, then over the pieces.
    """
    rows = files.select("doc_id", F.col("_metadata.file_name").alias("file"),
                        F.col("_metadata.row_index").alias("row"), "ids")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
            bounds = lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(bounds), pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "file", "row", "n_tokens", "ids_crc32"])

    sizes = rows.mapInArrow(measure, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                     "file string, row long, n_tokens long, ids_crc32 long")
    path = new_work_dir(files.sparkSession, "token-index")
    sizes.write.parquet(path)
    sizes = files.sparkSession.read.schema(sizes.schema).parquet(path).withColumn("piece", F.floor(F.col("row") / 4096))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    pieces = sizes.groupBy("file", "piece").agg(F.sum("n_tokens").alias("n"))
    whole = pieces.groupBy("file").agg(F.sum("n").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before(Window.orderBy("file"))), F.lit(0)).alias("file_start"))
    starts = pieces.join(whole, "file").select(
        "file", "piece", (F.col("file_start") + F.coalesce(
            F.sum("n").over(before(Window.partitionBy("file").orderBy("piece"))), F.lit(0))).alias("piece_start"))
    inside = F.coalesce(F.sum("n_tokens").over(before(Window.partitionBy("file", "piece").orderBy("row"))), F.lit(0))
    return sizes.withColumn("inside", inside).join(starts, ["file", "piece"]).select(
        "doc_id", (F.col("piece_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def token_file_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and index them from the files."""
    path = new_work_dir(spark, "token-files")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    write_token_files(docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
                      metadata=("lang", "source"))
    return token_index(read_token_files(spark, path))
