"""Byte-level BPE: encoding whole texts by a rank file, and decoding ids to the bytes they stand for.

The pattern splits a text into pieces that are encoded on their own.  No piece
runs from a non-space character into a space, so a text may be cut there
without changing a single id.  Long texts are encoded in such parts, which
keeps the pattern matcher's stack and memory small; runs of white space too
long for the matcher are encoded as the one piece they are.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: White space as the pattern's ``\s`` has it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_NEXT_CUT = re.compile(rf"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_LONG_SPACE = re.compile(rf"[{_SPACE}]{{10000,}}")
PART_CHARS = 100_000


@lru_cache(maxsize=2)
def encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """Cut a text into parts of about ``part_chars``, only where no piece can cross."""
    at = 0
    while len(text) - at > part_chars:
        cut = _NEXT_CUT.search(text, at + part_chars)
        if not cut:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def encode(bpe: tiktoken.Encoding, text: str, part_chars: int = PART_CHARS) -> list[int]:
    """The ids of a text, each piece encoded separately and special tokens as plain text."""
    if len(text) <= part_chars:
        return bpe.encode_ordinary(text)
    ids: list[int] = []
    for part in safe_parts(text, part_chars):
        at = 0
        for run in _LONG_SPACE.finditer(part):
            # Before a word, the last character of a run belongs to the next piece.
            end = run.end() - (run.end() < len(part))
            ids += bpe.encode_ordinary(part[at:run.start()])
            ids += bpe._encode_single_piece(part[run.start():end])
            at = end
        ids += bpe.encode_ordinary(part[at:])
    return ids


def _encoder(spark: SparkSession, rank_file: str):
    """Ship the rank file to the executors; returns a function that opens it there."""
    spark.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)
    return lambda: encoding(SparkFiles.get(name))


def encode_documents(docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text",
                     metadata: tuple[str, ...] = ()) -> DataFrame:
    """Every document's id, its ``metadata`` columns and ``ids``, an array of token ids.

    A null text has the ids of an empty one, that is none.  Repeated rows are
    encoded each, in the order of ``docs``; other columns are not read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), *metadata, F.col(text).alias("text"))
    opened = _encoder(docs.sparkSession, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = opened()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = pa.array([encode(bpe, t or "") for t in part.column(-1).to_pylist()], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], ["doc_id", *metadata, "ids"])

    return rows.mapInArrow(run, rows.drop("text").withColumn("ids", F.lit(None).cast("array<int>")).schema)


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """The documents of :func:`encode_documents` with ``content``, the bytes their ids stand for.

    Ids are decoded to raw bytes: a part of a text may end inside a character.
    """
    opened = _encoder(encoded.sparkSession, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = opened()
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            yield batch.append_column("content", pa.array([bpe.decode_bytes(i) for i in ids.to_pylist()], pa.binary()))

    return encoded.mapInArrow(run, encoded.withColumn("content", F.lit(b"")).schema)


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode every document; per document its token count and digests of ids and decoded bytes."""
    opened = _encoder(docs.sparkSession, rank_file)
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = opened()
        names = list(map(str, range(bpe.n_vocab)))
        for batch in batches:
            counts, ids_sha, bytes_sha = [], [], []
            for text in batch.column(1):
                ids = encode(bpe, text.as_py() or "")
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest())
                bytes_sha.append(hashlib.sha256(bpe.decode_bytes(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha), pa.array(bytes_sha)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                "n_tokens long, ids_sha256 string, decoded_sha256 string")


def byte_pair_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents with the multilingual ranks and decode them again."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, RANK_FILE))
