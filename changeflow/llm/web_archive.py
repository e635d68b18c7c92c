"""Web archives: WARC records of captured pages, and their merged index.

Pages are written as WARC files through Spark's text sink, so they can lie on
any file system Spark writes to. A page whose payload was captured before
becomes a revisit record that refers to the first one. Reading the archives
gives one index run per file, sorted by URL key and time; ranges of the runs
are merged by a loser tree into one globally ordered capture history.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator, Sequence
from typing import IO
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.storage import store
from changeflow.session import new_output_dir

#: Payload bytes that a file holds on average, before compression.
FILE_BYTES = 32 << 20
ENTRIES_PER_MERGE = 50_000
#: Smaller payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
LINE, END = "\r\n", "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archive(pages: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write one WARC record per row of ``pages (id, url, captured, payload)``.

    A null payload is an empty one, a null URL is left out. Of equal payloads
    of ``MIN_REVISIT_BYTES`` or more, the one with the smallest id is stored
    as ``response``; the others are ``revisit`` records without payload.
    A file takes as many records as fill ``file_bytes`` at their mean size.
    """
    payload = F.coalesce("payload", F.lit(""))
    digest = F.sha2(payload.cast("binary"), 256)
    mean = pages.agg(F.avg(F.octet_length("payload"))).first()[0]
    narrow = pages.select("id", digest.alias("digest"), F.octet_length(payload).alias("bytes")).where(F.col("bytes") >= MIN_REVISIT_BYTES)
    firsts = narrow.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    revisits = narrow.join(firsts, "digest").where("id > first").select("id", "digest", "first").distinct()
    rows = pages.withColumns({"digest": digest, "payload": payload}).join(revisits, ["id", "digest"], "left")
    again = F.col("first").isNotNull()
    record = F.concat(
        F.lit(f"WARC/1.1{LINE}WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit(f"{LINE}WARC-Record-ID: <urn:capture:"), F.col("id").cast("string"), F.lit(">"),
        F.lit(f"{LINE}WARC-Date: "), F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.coalesce(F.concat(F.lit(f"{LINE}WARC-Target-URI: "), F.regexp_replace("url", "[\r\n]", "")), F.lit("")),
        F.lit(f"{LINE}WARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(again, f"{LINE}WARC-Profile: {SAME_PAYLOAD}").otherwise(""),
        F.coalesce(F.concat(F.lit(f"{LINE}WARC-Refers-To: <urn:capture:"), F.col("first").cast("string"), F.lit(">")), F.lit("")),
        F.lit(f"{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
        F.when(again, 0).otherwise(F.octet_length("payload")).cast("string"), F.lit(END), F.when(again, "").otherwise(F.col("payload")),
    )
    per_file = max(1, int(file_bytes / max(mean or 0, 1_000)))
    rows.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", per_file).text(path)


def url_key(url: str | None) -> str:
    """A URL in an order that keeps a site together: host parts reversed, then the path and query."""
    try:
        parts = urlsplit(url or "")
    except ValueError:
        return (url or "").lower()
    host = (parts.hostname or "").removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def parse_records(archive: IO[bytes]) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """Header fields, offset and payload of each record of a WARC file, read one by one.

    The offset counts uncompressed bytes; seeking there reads that record.
    """
    while True:
        at = archive.tell()
        if not archive.readline():
            return
        lines = iter(lambda: archive.readline().decode().rstrip(LINE), "")
        fields = dict(line.split(": ", 1) for line in lines)
        yield fields, at, archive.read(int(fields["Content-Length"]))
        archive.read(len(END))


INDEX = (
    "url_key string, captured string, id long, url string, record_type string, refers_to long, payload_digest string, "
    "payload_bytes long, intact boolean, run string, offset long"
)
NAMES = [x.split()[0] for x in INDEX.split(", ")]


def _rows(schema: pa.Schema, rows: Sequence[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


def _arrow_index() -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}
    return pa.schema([(x.split()[0], kinds[x.split()[1]]) for x in INDEX.split(", ")])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The index of all records under ``path``: one run per file, each sorted by URL key, time and id.

    ``payload_digest`` and ``payload_bytes`` are computed from the payload
    read; a revisit has the digest it was written with and no bytes.
    ``intact`` tells whether a stored payload still has its digest.
    """

    def number(urn: str | None) -> int | None:
        return int(re.sub(r"\D*(-?\d+)>$", r"\1", urn)) if urn else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _arrow_index()
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                entries = []
                for fields, offset, payload in parse_records(gzip.open(pa.BufferReader(content.as_buffer()))):
                    kind, declared, url = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields.get("WARC-Target-URI")
                    found = hashlib.sha256(payload).hexdigest() if kind == "response" else declared
                    entries.append((
                        url_key(url), fields["WARC-Date"], number(fields["WARC-Record-ID"]), url, kind, number(fields.get("WARC-Refers-To")),
                        found, len(payload) if kind == "response" else None, found == declared, name.rsplit("/", 1)[-1], offset,
                    ))
                entries.sort(key=lambda e: e[:3])
                yield _rows(schema, entries)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    return files.mapInArrow(run, INDEX)


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so the next row needs one path of matches."""

    def __init__(self, runs: Sequence[Sequence[tuple]]):
        self.runs = [iter(r) for r in runs]
        self.heads = [next(r, None) for r in self.runs]
        self.losers = [-1] * len(runs)
        self.winner = self._play(1) if runs else -1

    def _beats(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and (x, a) <= (y, b))

    def _play(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        a, b = self._play(2 * node), self._play(2 * node + 1)
        win, lose = (a, b) if self._beats(a, b) else (b, a)
        self.losers[node] = lose
        return win

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[self.winner] is not None:
            best = self.winner
            yield self.heads[best]
            self.heads[best] = next(self.runs[best], None)
            node = (best + len(self.runs)) // 2
            while node:
                if self._beats(self.losers[node], best):
                    self.losers[node], best = best, self.losers[node]
                node //= 2
            self.winner = best


def merge_runs(index: DataFrame, entries_per_merge: int = ENTRIES_PER_MERGE) -> DataFrame:
    """Merge index runs into one table ordered by URL key, time and id.

    Each task merges one range of keys from all runs; a URL captured very
    often is split by time. Partitions follow each other in order.
    """
    ranges = max(1, -(-index.count() // entries_per_merge))
    keys = ("url_key", "captured", "id", "run", "offset")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, runs, at = [], {}, [NAMES.index(k) for k in keys]
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                runs.setdefault(row[NAMES.index("run")], []).append((*(row[k] for k in at), len(rows)))
                rows.append(row)
        for entries in runs.values():
            entries.sort()  # shuffled blocks may arrive in any order; sorted stretches are kept
        schema, merged = _arrow_index(), [rows[e[-1]] for e in LoserTree(list(runs.values()))]
        for start in range(0, len(merged), 10_000):
            yield _rows(schema, merged[start : start + 10_000])

    return index.select(*NAMES).repartitionByRange(ranges, *keys).mapInArrow(run, INDEX)


def capture_history(pages: DataFrame) -> DataFrame:
    """Archive ``pages (id, url, captured, payload)``, read the archives back and merge their index.

    Returns the columns of ``read_archive`` in global order, one row per page;
    revisits have the payload size of the record they refer to. An empty
    table gives no rows.
    """
    spark = pages.sparkSession
    path = new_output_dir(spark, "web_archive")
    write_archive(pages, path)
    index = store(read_archive(spark, path), "web_archive")
    stored = index.where("record_type = 'response'").groupBy(F.col("id").alias("refers_to"), "payload_digest").agg(F.max("payload_bytes").alias("_bytes"))
    known = index.join(stored, ["refers_to", "payload_digest"], "left").withColumn("payload_bytes", F.coalesce("payload_bytes", "_bytes"))
    return merge_runs(store(known.select(*NAMES), "web_archive"))
