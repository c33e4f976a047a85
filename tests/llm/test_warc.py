"""Archives are written, read back and compared with the pages. All pages are made up for the test."""

import hashlib

from palimpsest.llm.warc import _uri, read_archive, write_archive

SCHEMA = "html string, page_id long, digest int, url string"


def pages():
    long = "<p>" + "é" * 80
    rows = [(long, 9, 1, "http://a/\r\nX: y"), (long, 4, 1, None), (long, None, 1, "http://b"), ("short", 2, 1, "u"), ("short", 3, 1, "u")]
    rows += [(None, 5, 1, "u"), ("", 6, 1, "u"), ("x\r\n\r\ny" * 50, 7, 1, "u"), (long, 9, 1, "http://a/\r\nX: y")]
    return rows + [("z" * 5000 + str(i), i, 0, "v") for i in range(100, 160)]


def test_round_trip_and_equal_files(spark, tmp_path):
    rows, shas = pages(), []
    for name, parts in (("a", 1), ("b", 7)):
        folder = f"file://{tmp_path}/{name}"
        manifest = write_archive(spark.createDataFrame(rows, SCHEMA).repartition(parts), folder, 50_000, 300)
        got = read_archive(manifest, folder).collect()
        shas.append({(r.file, r.records, r.sha256) for r in manifest.collect()})
    assert shas[0] == shas[1] and len(shas[0]) > 3
    assert sorted(p.name for p in (tmp_path / "a").glob("*.gz")) == sorted(f for f, _, _ in shas[0])
    want = []
    for html, page, _, _ in rows:
        data = (html or "").encode()
        same = [p for h, p, _, _ in rows if h == html and p is not None]
        refers = min(same) if len(data) >= 100 and min(same) != page else None
        want.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers is not None else "response", refers))
    assert sorted(want, key=str) == sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=str)
    assert {bytes(r.payload) for r in got if r.record_type == "response"} == {(h or "").encode() for h, *_ in rows}


def test_no_pages(spark, tmp_path):
    folder = f"file://{tmp_path}/none"
    assert read_archive(write_archive(spark.createDataFrame([], SCHEMA), folder), folder).count() == 0


def test_one_far_off_id_does_not_gather_the_others(spark, tmp_path):
    rows = [("y" * 1000 + str(i), i, 0, "v") for i in range(100)] + [("far", 2**60, 0, "v")]
    manifest = write_archive(spark.createDataFrame(rows, SCHEMA), f"file://{tmp_path}/far", 10_000).collect()
    assert len({r.file[:12] for r in manifest}) >= 8
    assert max(r.records for r in manifest) <= 15


def test_bucket_names_of_hadoop_are_understood():
    assert [_uri(x) for x in ("s3a://bucket/a", "file:///a", "/a")] == ["s3://bucket/a", "file:///a", "/a"]
