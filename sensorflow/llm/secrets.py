"""Secret scan: credentials in whole texts, weak candidates confirmed by what stands near them.

Three strong kinds are always reported: values assigned to a secret's name
(``assign``), cloud access ids (``access``) and long hexadecimal strings
(``hex``).  A login name, a URL with its host or a random-looking token means
little alone; such weak parts are reported only as a set.  Within a document, a
scope of ``reach`` characters around each part is joined with the positions of
the other parts (an interval join over sorted positions, done where the text
is, so nothing is shuffled): a weak secret needs an identifier or an endpoint
in its scope, an identifier or endpoint needs a secret.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "login", "endpoint", "token")
STRONG_KINDS = KINDS[:3]

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
LOGIN = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id|access_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@+-]{3,64})""",
                   re.IGNORECASE | re.ASCII)
ENDPOINT = re.compile(r"\b[a-z][a-z0-9+]{1,9}://[^\s\"'<>|]{4,}", re.ASCII)
TOKEN = re.compile(r"(?=[A-Za-z0-9+/_-]*[0-9])(?=[A-Za-z0-9+/_-]*[A-Z])(?=[A-Za-z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}={0,2}")
TOKEN_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def strong_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every strong secret; spans of one kind never overlap."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS_ID.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def linked_spans(text: str, strong: list[tuple[int, int, int]], reach: int) -> list[tuple[int, int, int]]:
    """Weak parts that have a complementary part starting within ``reach`` characters."""
    taken = sorted((s, e) for s, _, e in strong)
    last_end = [0]
    for _, e in taken:
        last_end.append(max(last_end[-1], e))
    free = lambda s, e: last_end[bisect_left(taken, (e,))] <= s
    weak = {kind: [(m.start(), m.end()) for m in pattern.finditer(text) if free(m.start(), m.end())]
            for kind, pattern in ((3, LOGIN), (4, ENDPOINT))}
    links = weak[4]
    in_link = lambda at: (i := bisect_right(links, (at, len(text)))) > 0 and at < links[i - 1][1]
    weak[5] = [(m.start(), m.end()) for m in TOKEN_RUN.finditer(text)
               if TOKEN.match(m.group()) and free(m.start(), m.end()) and not in_link(m.start())]
    identifiers = sorted([s for s, k, _ in strong if k == 1] + [s for k in (3, 4) for s, _ in weak[k]])
    secrets = sorted([s for s, k, _ in strong if k != 1] + [s for s, _ in weak[5]])
    near = lambda places, at: bisect_left(places, at - reach) < bisect_right(places, at + reach)
    return [(s, kind, e) for kind, spans in weak.items() for s, e in spans
            if near(identifiers if kind == 5 else secrets, s)]


def text_spans(text: str, reach: int) -> list[tuple[int, int, int]]:
    strong = strong_spans(text)
    return sorted(strong + linked_spans(text, strong, reach))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", reach: int = 400) -> DataFrame:
    """Every document's id and ``spans`` (kind, start, end in code points, end exclusive).

    Null and empty texts have no spans; repeated rows are scanned each; columns
    other than the id and the text are not read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in text_spans(t.as_py() or "", reach)]
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _ARROW_SPANS)], ["doc_id", "spans"])

    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans {SPANS_TYPE}")


def redact_secrets(docs: DataFrame, text: str = "text", reach: int = 400, mask: str = "[SECRET]") -> DataFrame:
    """The same documents and columns with every reported span of ``text`` replaced by ``mask``.

    Overlapping spans become one mask.  Null texts stay null.
    """
    def cut(value: str) -> str:
        parts, at = [], 0
        for start, _, end in text_spans(value, reach):
            if start >= at:
                parts += [value[at:start], mask]
            at = max(at, end)
        return "".join([*parts, value[at:]]) if parts else value

    position = docs.columns.index(text)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([None if t is None else cut(t) for t in batch.column(position).to_pylist()],
                             batch.schema.field(position).type)
            yield batch.set_column(position, batch.schema.field(position), texts)

    return docs.mapInArrow(clean, docs.schema)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: strong secrets by kind, a digest of their spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    strong = F.filter("spans", lambda s: s["kind"].isin(*STRONG_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, STRONG_KINDS),
                        F.sha2(spans_text(strong).cast("binary"), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
