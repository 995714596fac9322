"""Web archives: WARC files with deduplicated payloads and one sorted index.

Each task writes one archive and a run of index entries sorted by URL key and
time. The runs are then merged: every task takes one range of keys from all
runs and plays them against each other in a loser tree, so that the index
parts in order give each address's captures in order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.storage import file_system, run_folder, stored

ENTRY = ("url_key string, captured string, page_id long, run string, "
         "offset long, length long")
NO_PAGE_ID = "none"


def url_key(url: str | None) -> str:
    """Sort key of an address: host parts from the top down, then the path."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # an address that cannot be read sorts by its text
        return url or ""
    return f"{host}){parts.path}" + (f"?{parts.query}" if parts.query else "")


def record(page_id: int | None, url: str | None, payload: bytes, captured: str,
           refers_to: int | None) -> bytes:
    """One WARC record; with ``refers_to`` a revisit that leaves the payload out."""
    name = lambda i: f"<urn:page:{NO_PAGE_ID if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to is not None else payload)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {captured}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(raw: bytes) -> dict:
    """Fields of one WARC record; a response's payload is checked against its digest."""
    def fields(part: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in part.decode().split("\r\n")[1:])

    def page(name: str | None) -> int | None:
        number = name and name.rsplit(":", 1)[1][:-1]
        return None if number in (None, NO_PAGE_ID) else int(number)

    head, rest = raw.split(b"\r\n\r\n", 1)
    head = fields(head)
    http, payload = rest[: int(head["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    if head["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in {head['WARC-Record-ID']}")
    return {"page_id": page(head["WARC-Record-ID"]), "payload_bytes": int(fields(http)["Content-Length"]),
            "payload_digest": digest, "record_type": head["WARC-Type"], "refers_to": page(head.get("WARC-Refers-To"))}


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: one comparison per level and entry.

    Each inner node keeps the loser of its match; the winner is replaced by
    its run's next entry, which replays only the path to the root.
    """
    size = max(1, len(runs))
    heads = [iter(run) for run in runs]
    entry = [next(h, None) for h in heads]
    losers = [-1] * size

    def beats(a: int, b: int) -> bool:
        return entry[b] is None or entry[a] is not None and (entry[a], a) < (entry[b], b)

    def replay(winner: int) -> int:
        node = (winner + size) // 2
        while node:
            if losers[node] < 0:  # while the tree fills: wait here for an opponent
                losers[node] = winner
                return -1
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        return winner

    winner = -1
    for i in range(len(runs)):
        winner = max(winner, replay(i))
    while winner >= 0 and entry[winner] is not None:
        yield entry[winner]
        entry[winner] = next(heads[winner], None)
        winner = replay(winner)


def write_archives(pages: DataFrame, folder: str, captured: str = "2024-01-01T00:00:00Z",
                   least_bytes: int = 0) -> DataFrame:
    """Write one WARC record per page and return the merged index.

    ``pages`` has page_id, url and html (null: empty). Of pages with equal
    payloads of ``least_bytes`` or more, the one with the largest page_id is
    stored and all others are revisits of it. The index has one row per
    record with its archive (``run``), offset and length.
    """
    pages = pages.select(pages["page_id"].cast("long"), pages["url"].cast("string"),
                         F.coalesce(pages["html"], F.lit("")).alias("html"))
    payload = F.sha1(F.encode("html", "utf-8"))
    shared = stored(pages.where(F.octet_length("html") >= least_bytes).groupBy(payload.alias("payload"))
                    .agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
                    .where("n > 1").select("payload", "kept"), folder, "shared")
    rows = (pages.withColumn("payload", payload).join(shared, "payload", "left")
            .select("page_id", "url", "html", F.expr("nullif(kept, page_id)").alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = file_system(folder)
        run, entries, offset, out = f"{uuid4().hex}.warc.gz", [], 0, None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    files.create_dir(f"{base}/archives", recursive=True)
                    out = files.open_output_stream(f"{base}/archives/{run}", compression=None)
                member = gzip.compress(record(page_id, url, html.encode(), captured, refers_to), 1, mtime=0)
                out.write(member)
                entries.append((url_key(url), captured, page_id, run, offset, len(member)))
                offset += len(member)
        if out:
            out.close()
            yield _entries(sorted(entries, key=_order))

    runs = stored(rows.mapInArrow(write, ENTRY), folder, "runs")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_run: dict[str, list] = {}
        for batch in batches:
            for entry in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                by_run.setdefault(entry[3], []).append((_order(entry), entry))
        for run in by_run.values():
            run.sort(key=lambda pair: pair[0])  # in order already, unless the shuffle mixed a run's blocks
        merged = []
        for _, entry in merge_runs([by_run[name] for name in sorted(by_run)]):
            merged.append(entry)
            if len(merged) >= 10_000:
                yield _entries(merged)
                merged = []
        if merged:
            yield _entries(merged)

    # The page id is part of the range, so one address with many captures still spreads.
    return stored(runs.repartitionByRange("url_key", "captured", "page_id").mapInArrow(merge, ENTRY),
                  folder, "index")


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0, entry[4]


def _entries(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                           ["url_key", "captured", "page_id", "run", "offset", "length"])


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Fetch every record that ``index`` lists and return its fields."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = file_system(folder)
        for batch in batches:
            rows, source, name = [], None, None
            places = zip(*(batch.column(c).to_pylist() for c in ("run", "offset", "length")), strict=True)
            for run, offset, length in sorted(places):
                if run != name:
                    if source:
                        source.close()
                    source, name = files.open_input_file(f"{base}/archives/{run}"), run
                source.seek(offset)
                rows.append(read_record(gzip.GzipFile(fileobj=io.BytesIO(source.read(length))).read()))
            if source:
                source.close()
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                ("record_type", pa.string()), ("refers_to", pa.int64())]))

    return index.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, "
                                  "record_type string, refers_to long")


def archive_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then read every record back through the merged index."""
    folder = run_folder(spark, "archives")
    return read_archives(write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder), folder)
