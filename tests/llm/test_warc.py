from __future__ import annotations

import gzip
import hashlib
import random

import pytest

from pyspark.sql import functions as F

from marketlens.llm import warc


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    """Made-up pages: long and short repeats, odd addresses and rows, and text that looks like an archive."""
    rng = random.Random(7)
    long_text = "<p>é repeated</p>" * 20
    rows = [(i, f"http://x.example/{i}", "".join(rng.choice("abc <>é\n") for _ in range(rng.randint(0, 900)))) for i in range(200)]
    rows += [(i, None, long_text) for i in range(400, 300, -1)] + [(i, "http://x/ä b\r\nc", "short") for i in range(500, 510)]
    return [*rows, (600, "", None), (None, "n", long_text), (301, None, long_text), (700, "w", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n" * 9), (800, "b", "z" * 3_000_000)]


def expected(rows: list[tuple]) -> list[tuple]:
    out, first = [], {}
    for i, _, html in rows:
        if i is not None and len((html or "").encode()) >= 100:
            first[html] = min(i, first.get(html, i))
    for i, _, html in rows:
        data = (html or "").encode()
        other = first.get(html, i) if len(data) >= 100 else i
        out.append((i, len(data), hashlib.sha256(data).hexdigest(), "response" if other == i else "revisit", None if other == i else other))
    return sorted(out, key=str)


def test_round_trip(spark, pages, tmp_path):
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4).write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(map(tuple, warc.run_warc_round_trip(spark, str(tmp_path)).collect()), key=str) == expected(pages)


def test_every_split_size_gives_each_record_once(spark, pages, tmp_path):
    df = spark.createDataFrame(pages[:310], "page_id long, url string, html string").coalesce(1)
    archives = warc.write_archives(df, f"file://{tmp_path}/warc")
    for split in (97, 1000, 1 << 20):
        found = warc.read_archives(archives, split_bytes=split).collect()
        assert sorted(int(r.record_id) for r in found) == sorted(p[0] for p in pages[:310])
    tasks = warc.read_archives(archives, split_bytes=1000).select(F.spark_partition_id()).distinct().count()
    assert tasks > 10
    assert gzip.open(archives.first().path.removeprefix("file://")).read().count(b"WARC/1.1\r\n") == 310


def test_false_magic_bytes_and_cut_archives(tmp_path):
    member = warc._record({"refers_to": None, "payload_bytes": 3, "payload": b"abc", "record_id": "1", "uri": None, "payload_digest": "x"}, "now")
    path = tmp_path / "a.warc.gz"
    path.write_bytes(warc.MAGIC + b"noise" + gzip.compress(b"not an archive") + member + warc.MAGIC)
    reader = warc.RangeReader(f"file://{path}", 0, path.stat().st_size, step=7)
    assert [warc._parsed(m)["payload"] for m in reader.members()] == [b"abc"]
    path.write_bytes(member[:-12])
    with pytest.raises(EOFError):
        list(warc.RangeReader(f"file://{path}", 0, len(member)).members())


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.run_warc_round_trip(spark, str(tmp_path)).count() == 0
