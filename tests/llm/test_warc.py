import hashlib

from tidemark.llm.warc import read_captures, read_records, write_captures
from tidemark.session import scratch_path


def test_round_trip(spark):
    big, other = "<p>é" + "x" * 1200, "y" * 999
    html = [big, "small", None, big, other, other, "", big, "WARC/1.1\r\n\r\nlooks like a record", big]
    ids = [3, 4, 5, 9, 6, 7, 8, 1, None, None]
    pages = spark.createDataFrame([(i, f"http://a.test/{i} x", h, "extra") for i, h in zip(ids, html)], "page_id long, url string, html string, kind string")
    folder = scratch_path(spark, "warc-test")
    write_captures(pages, folder)
    rows = read_captures(spark, folder).collect()
    expected = []
    for i, h in zip(ids, html):
        data = (h or "").encode()
        revisit = h == big and i != 9
        expected.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 9 if revisit else None))
        if not revisit:
            assert data in [bytes(r["payload"]) for r in rows if r["page_id"] == i and r["payload"] is not None]
    got = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"] and r["refers_to"]["page_id"]) for r in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert read_records(spark, folder).count() == 3 * len(ids)
    sizes = [(r["page_id"], r["payload_bytes"], r["payload"]) for r in read_captures(spark, folder, payloads=False).collect()]
    assert sorted(sizes, key=str) == sorted([(i, n, None) for i, n, *_ in expected], key=str)


def test_equal_rows_and_no_rows(spark):
    pages = spark.createDataFrame([(1, None, "z" * 2000)] * 2 + [(0, None, "z" * 2000)], "page_id long, url string, html string")
    folder = scratch_path(spark, "warc-test")
    write_captures(pages, folder)
    rows = sorted((r["page_id"], r["record_type"], r["payload_bytes"]) for r in read_captures(spark, folder).collect())
    assert rows == [(0, "revisit", 2000), (1, "response", 2000), (1, "response", 2000)]
    folder = scratch_path(spark, "warc-test")
    write_captures(pages.limit(0), folder)
    assert read_captures(spark, folder).count() == 0
