import base64
import hashlib
import random

from panelcraft.llm.archives import archive_report, merge_runs, read_archives, url_key, write_archives
from panelcraft.llm.storage import run_folder


def test_loser_tree():
    rng = random.Random(3)
    for k in range(9):
        runs = [sorted((rng.randrange(20),) for _ in range(rng.randrange(12))) for _ in range(k)]
        assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_url_key():
    assert url_key("http://Www.Example.org/a?b=1#c") == "org,example,www)/a?b=1"
    assert url_key(None) == ")" and url_key("http://[bad") == "http://[bad"


def check(rows, got, least=0):
    groups = {}
    for page_id, _, html in rows:
        groups.setdefault(html or "", []).append(page_id)
    assert len(got) == len(rows)
    html = {i: h or "" for i, _, h in rows}
    for r in got:
        payload = html[r.page_id].encode()
        kept = max(groups[html[r.page_id]]) if len(payload) >= least else r.page_id
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if kept == r.page_id else ("revisit", kept))


def test_history_order_and_odd_pages(spark):
    rows = [(i, ["http://a.org/x", None, "http://b.org/é\r\n", "bad url"][i % 4],
             [None, "", "<p>é</p>", f"page {i}", "\r\n\r\n"][i % 5]) for i in range(60)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, payload int").repartition(5)
    for least in (0, 5):
        folder = run_folder(spark, "test")
        index = write_archives(pages, folder, least_bytes=least)
        check(rows, read_archives(index, folder).collect(), least)
    parts = index.rdd.glom().collect()
    keys = sorted(([(r.url_key, r.captured, r.page_id) for r in part] for part in parts if part), key=lambda p: p[0])
    flat = [k for part in keys for k in part]
    assert flat == sorted(flat) and len(flat) == 60


def test_report_on_tables(spark, odd):
    rows = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    check(rows, archive_report(spark, odd).collect())
    assert write_archives(spark.createDataFrame([], "page_id long, url string, html string"),
                          run_folder(spark, "test")).count() == 0
