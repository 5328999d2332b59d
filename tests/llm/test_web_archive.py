"""Exact round trips of made-up pages through packages, and ZIP files that others can open."""

import glob
import gzip
import hashlib
import zipfile

from souk.llm.web_archive import INDEX, RECORDS, package_index, read_records, write_packages


def test_round_trip(spark, tmp_path):
    long = "é<p>\r\n\r\nWARC/1.1\r\n</p>" * 20
    html = {5: long, 3: long, 9: long, 1: "short", 2: "short", 4: None, 6: "", 7: "x" * 99, 8: "x" * 99, 10: "y" * 100, 11: "y" * 100, 12: "\n"}
    rows = [(k, None if k == 5 else f"http://a/{k}\r\nX: é", h, "z") for k, h in html.items()]
    write_packages(spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3), f"{tmp_path}/a", limit=200)
    index = package_index(spark, f"{tmp_path}/a")
    got = {r.page_id: r for r in read_records(index).collect()}
    assert len(got) == len(html) and {k: r.url for k, r in got.items()} == {k: u for k, u, *_ in rows}
    first = {5: 3, 9: 3, 11: 10}
    for k, text in html.items():
        payload, r = (text or "").encode(), got[k]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", first[k]) if k in first else ("response", None))
        assert r.payload is None if k in first else bytes(r.payload) == payload
    assert [r.page_id for r in read_records(index.where("page_id = 10")).collect()] == [10]

    files = glob.glob(f"{tmp_path}/a/part-*")
    assert len(files) > 3
    for name in files:
        with zipfile.ZipFile(name) as package:
            assert package.testzip() is None and package.namelist() == [RECORDS, INDEX]
            assert gzip.decompress(package.read(RECORDS)).startswith(b"WARC/1.1\r\n")


def test_empty_table(spark, tmp_path):
    write_packages(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/b")
    assert read_records(package_index(spark, f"{tmp_path}/b")).count() == 0
