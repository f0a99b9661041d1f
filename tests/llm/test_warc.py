"""Archives: an exact round trip of pages, also read by a plain Zstandard decoder."""

from __future__ import annotations

import glob

import zstandard

from logscope.llm import warc
from logscope.llm.warc import payload_digest, read_archives, write_archives

PAGE = "<html><body>" + "some repeated words of a page, " * 40 + "</body></html>"
# (page_id, url, html): made-up pages, with copies, nulls and odd characters.
PAGES = ([(i, f"http://example.test/{i}", PAGE + str(i)) for i in range(200)]
         + [(200, None, PAGE), (201, "http://example.test/a b\nc", PAGE), (202, "x", PAGE), (203, "y", None),
            (204, "z", ""), (205, "é", "漢字 🙂 P*M\x18\0\0\0\0 \r\n\r\n WARC/1.1"), (206, "long", "long " * 100_000)])


def archived(spark, tmp_path, rows, **options):
    pages = spark.createDataFrame([(*r, "other") for r in rows], "page_id long, url string, html string, value string")
    path = str(tmp_path / "archives")
    write_archives(pages.repartition(3), path, **options)
    return path, {int(r["page_id"]): r for r in read_archives(spark, path).collect()}


def test_pages_come_back_whole(spark, tmp_path):
    path, got = archived(spark, tmp_path, PAGES)
    assert sorted(got) == [i for i, _, _ in PAGES]
    latest = {html or "": i for i, _, html in PAGES}
    for i, _, html in PAGES:
        payload, record = (html or "").encode(), got[i]
        assert (record["payload_bytes"], record["payload_digest"]) == (len(payload), payload_digest(payload))
        if latest[html or ""] == i:
            assert (record["record_type"], record["refers_to"], record["payload"]) == ("response", None, payload)
        else:
            assert (record["record_type"], record["refers_to"]) == ("revisit", str(latest[html or ""]))


def test_an_archive_is_a_zstandard_file_with_a_leading_dictionary(spark, tmp_path):
    path, _ = archived(spark, tmp_path, PAGES)
    data = open(glob.glob(f"{path}/part-*")[0], "rb").read()
    size = int.from_bytes(data[4:8], "little")
    shared = zstandard.ZstdCompressionDict(data[8:8 + size])
    text = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(data[8 + size:], read_across_frames=True).read()
    assert text.startswith(b"WARC/1.1\r\n") and text.count(b"WARC-Record-ID") > 1


def test_small_payloads_refer_to_nothing(spark, tmp_path):
    _, got = archived(spark, tmp_path, [(1, "a", "same"), (2, "b", "same")], min_bytes=5)
    assert [got[i]["record_type"] for i in (1, 2)] == ["response", "response"]


def test_the_dictionary_sample_stays_small_without_ids(spark, tmp_path, monkeypatch):
    sizes, train = [], warc.train_dictionary
    monkeypatch.setattr(warc, "train_dictionary", lambda records: sizes.append(len(records)) or train(records))
    pages = spark.range(5000).selectExpr("CAST(null AS long) AS page_id", "'u' AS url", "concat('page ', id % 2500) AS html")
    write_archives(pages, str(tmp_path / "archives"))
    assert 0 < sizes[0] < 1.5 * warc.SAMPLE_PAGES
