"""Web archives: writing pages as WARC records, reading them back, and one index over all files.

Pages with equal payloads are stored once; the others are revisit records
that refer to it.  Each archive file gives a sorted run of captures.
The runs are cut at common boundaries, and the slices of each range are merged with a
loser tree, which gives one history ordered by URL key and time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from .tables import hashed_sample, stored

END = "\r\n"
_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CAPTURE = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long, file string, record_start long, record_bytes long")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base32, as archives write it."""
    digest = F.sha1(payload.cast("binary"))
    # Five hexadecimal digits are four digits of base 32.
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), _HEX32, _BASE32)


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, url, payload, its size and digest, and the page it repeats, if any.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest page_id holds the payload.  A null html is an empty payload.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"), base32_sha1(payload).alias("payload_digest"))
    repeated = pages.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
    repeated = stored(repeated.where("n > 1").drop("n"), "repeated-payloads")
    refers_to = F.when(F.col("holder") != F.coalesce("page_id", F.lit(-1)), F.col("holder"))
    return pages.join(repeated, "payload_digest", "left").withColumn("refers_to", refers_to).drop("holder")


def write_archives(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z", records_per_file: int = 1000) -> None:
    """Write pages (as from ``with_revisits``) as gzipped WARC 1.1 files.

    Blanks and control characters in a URL are written as %20.
    """
    revisit = F.col("refers_to").isNotNull()

    def line(name: str, *value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), *value, F.lit(END))

    def page(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"),
                    line("Content-Length", F.col("payload_bytes").cast("string")), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20")
    record = F.concat(
        F.lit(f"WARC/1.1{END}"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Target-URI", url),
        line("WARC-Date", F.lit(captured_at)), line("WARC-Record-ID", page("page_id")),
        F.when(revisit, F.concat(line("WARC-Refers-To", page("refers_to")), line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("WARC-Payload-Digest", F.lit("sha1:"), "payload_digest"), line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit(END), block)
    writer = pages.select(record.alias("value")).write.option("maxRecordsPerFile", str(records_per_file))
    writer.option("lineSep", 2 * END).option("compression", "gzip").text(path)


def url_key(url: str) -> str:
    """The host's labels from the top domain down, then the path and query: com,example)/a?b=1."""
    match = re.match(r"(?s).*?://([^/?#]*)([^#]*)", url)
    host, rest = match.groups() if match else ("", url)
    return ",".join(reversed(host.lower().split("."))) + ")" + (rest or "/")


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes, int, int]]:
    """(headers, payload, start, length) of each record of an archive, by its stated lengths."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        headers = dict(h.split(": ", 1) for h in data[at:body - 4].decode().split(END)[1:])
        end = body + int(headers["Content-Length"])
        inner = data.index(b"\r\n\r\n", body) + 4
        headers |= {f"http-{k}": v for k, v in (h.split(": ", 1) for h in data[body:inner - 4].decode().split(END)[1:])}
        yield headers, data[inner:end], at, end - at
        at = end + 4


def _capture(headers: dict[str, str], payload: bytes) -> dict:
    def page(name: str) -> int | None:
        digits = headers.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    kind, digest, size = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(headers["http-Content-Length"])
    if kind == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (found, len(payload)) != (digest, size):
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged: its payload has the digest {found}, not {digest}")
    return {"url_key": url_key(headers["WARC-Target-URI"]), "captured_at": headers["WARC-Date"], "page_id": page("WARC-Record-ID"),
            "payload_bytes": size, "payload_digest": digest, "record_type": kind, "refers_to": page("WARC-Refers-To")}


def _order(capture: dict) -> tuple:
    return capture["url_key"], capture["captured_at"], -1 if capture["page_id"] is None else capture["page_id"]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Captures of all archive files under ``path``; each file's captures are one sorted run."""
    schema = pa.schema([(f.split()[0], pa.string() if f.split()[1] == "string" else pa.int64()) for f in CAPTURE.split(", ")])

    def read(batches):
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                places = {"file": name.as_py()}
                run = [_capture(headers, payload) | places | {"record_start": start, "record_bytes": size}
                       for headers, payload, start, size in read_records(gzip.decompress(content.as_py()))]
                yield pa.RecordBatch.from_pylist(sorted(run, key=_order), schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    return files.mapInArrow(read, CAPTURE)


class LoserTree:
    """Merges sorted sources; every inner node keeps the loser of its match, so a step replays one path."""

    def __init__(self, sources: list[Iterable]):
        self.sources = [iter(s) for s in sources]
        self.heads = [self._next(i) for i in range(len(sources))]
        self.losers = [0] * max(len(sources), 1)
        self.winner = self._play(1) if sources else 0

    def _next(self, source: int) -> tuple:
        item = next(self.sources[source], None)
        return (1,) if item is None else (0, _order(item), source, item)

    def _play(self, node: int) -> int:
        n = len(self.sources)
        if node >= n:
            return node - n
        a, b = self._play(2 * node), self._play(2 * node + 1)
        winner, self.losers[node] = (a, b) if self.heads[a][:3] <= self.heads[b][:3] else (b, a)
        return winner

    def __iter__(self) -> Iterator[dict]:
        n = len(self.sources)
        while n and not self.heads[self.winner][0]:
            winner = self.winner
            yield self.heads[winner][3]
            self.heads[winner] = self._next(winner)
            node = (winner + n) // 2
            while node:
                if self.heads[self.losers[node]][:3] < self.heads[winner][:3]:
                    winner, self.losers[node] = self.losers[node], winner
                node //= 2
            self.winner = winner


def merge_runs(captures: DataFrame, range_rows: int = 200_000, sample_rows: int = 20_000) -> DataFrame:
    """All captures in one order: by ``range_no``, then ``position``.

    The order is by URL key, time and page_id.  ``captures`` come in sorted runs, as from
    ``read_archives``.  Boundaries between ranges of about ``range_rows`` captures come from a sample.
    """
    captures = stored(captures, "capture-runs")
    ranges = -(-captures.count() // range_rows)
    sample = sorted(map(_order, map(lambda r: r.asDict(), hashed_sample(captures, ["file", "record_start"], sample_rows).select("url_key", "captured_at", "page_id").collect())))
    cuts = [sample[i * len(sample) // ranges] for i in range(1, ranges)] if sample else []
    schema = pa.schema([(f.split()[0], pa.string() if f.split()[1] == "string" else pa.int64()) for f in CAPTURE.split(", ")])

    def slice_runs(batches):
        for batch in batches:
            slices: list[tuple[int, list[dict]]] = []
            before = None
            for capture in batch.to_pylist():
                here = bisect_right(cuts, _order(capture)), capture["file"]
                if here != before:
                    slices.append((here[0], []))
                slices[-1][1].append(capture)
                before = here
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in slices], pa.int32()), pa.array([s for _, s in slices], pa.list_(pa.struct(list(schema))))], ["range_no", "run"])

    def merge(key: tuple, runs: pa.Table) -> pa.Table:
        merged = list(LoserTree(runs["run"].to_pylist()))
        table = pa.Table.from_pylist(merged, schema)
        return table.append_column("range_no", pa.array([key[0].as_py()] * len(merged), pa.int32())).append_column("position", pa.array(range(len(merged)), pa.int64()))

    slices = captures.mapInArrow(slice_runs, f"range_no int, run array<struct<{CAPTURE.replace(' ', ':').replace(',:', ',')}>>")
    return slices.groupBy("range_no").applyInArrow(merge, f"{CAPTURE}, range_no int, position long")


def archive_pages(pages: DataFrame, least_bytes: int = 0, path: str | None = None) -> DataFrame:
    """Write pages (page_id, url, html) to archives, read these back and return their merged index."""
    path = path or run_dir(pages.sparkSession, "archives")
    write_archives(with_revisits(pages, least_bytes), path)
    return merge_runs(read_archives(pages.sparkSession, path))
