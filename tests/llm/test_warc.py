"""Archives: what is read back, and single records through the index."""

import base64
import hashlib

from pyarrow import fs

from cohortlens.llm import warc


def test_pages_come_back(spark):
    rows = [(5, "http://a/", "<p>x</p>"), (3, "http://b/", "<p>x</p>"), (9, None, "<p>x</p>"),
            (1, "u", None), (2, "u", ""), (4, "http://c/\r\nX: y", "é\r\n\r\nWARC/1.1 ü" * 1000),
            (7, "u", "z" * 3_000_000), (8, "u", "only")]
    pages = spark.createDataFrame([(*r, "extra") for r in rows],
                                  "page_id long, url string, html string, archive string")
    got = {r["page_id"]: tuple(r)[1:] for r in warc.archive_pages(pages).collect()}
    least = {}
    for i, _, html in sorted(rows):
        least.setdefault(html or "", i)
    for i, _, html in rows:
        raw = (html or "").encode()
        first = least[html or ""]
        assert got[i] == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(),
                          "response" if first == i else "revisit", None if first == i else first)
    assert len(got) == len(rows)
    assert warc.archive_pages(pages.limit(0)).collect() == []


def test_one_record_by_its_index(spark, tmp_path):
    rows = [(i, f"http://site/{i}", f"page {i} " * 9000) for i in range(60)]
    records = spark.createDataFrame(rows, "record_id long, url string, payload string").coalesce(1)
    index = warc.write_archives(records, tmp_path.as_uri())
    place = index.where("record_id = 41").first()
    assert place["frame"] > 0
    archive = warc.ArchiveReader(fs.LocalFileSystem(), str(tmp_path / place["archive"]))
    head, body, _ = warc.parse_record(archive.frame(place["frame"]), place["frame_offset"])
    assert head["WARC-Target-URI"] == "http://site/41" and body.decode() == rows[41][2]
