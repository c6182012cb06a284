import base64
import hashlib
import json
import os

from offerscope.llm.warc import read_warc, write_warc

PAGES = [(i, f"http://h/{i}", f"<p>page {i % 7} é</p>" * (i % 5)) for i in range(60)]
PAGES += [(60, None, None), (61, "http://h/a b\nc", ""), (62, "x", "\r\n\r\nWARC/1.1\r\n"), (3, "http://h/3", "<p>page 3 é</p>" * 3), (None, "n", "only")]


def test_round_trip(frame, spark, tmp_path):
    pages = frame(PAGES, "page_id long, url string, html string")
    folders = [f"{tmp_path}/{i}" for i in "ab"]
    for folder in folders:
        write_warc(pages, folder, shard_bytes=400, file_bytes=300)
    names = sorted(os.listdir(folders[0]))
    assert len([n for n in names if n.endswith(".warc.gz")]) > 5
    assert names == sorted(os.listdir(folders[1]))
    for n in names:
        if not n.endswith(".crc"):
            assert open(f"{folders[0]}/{n}", "rb").read() == open(f"{folders[1]}/{n}", "rb").read()
    first = {}
    for i, _, html in PAGES:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    expected, seen = [], set()
    for i, _, html in PAGES:
        data, to = (html or "").encode(), first.get(html or "")
        response = to is None or to == i and i not in seen
        seen.add(i)
        expected.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if response else "revisit", None if response else to))
    got = read_warc(spark, folders[0]).drop("url")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_no_pages(frame, spark, tmp_path):
    pages = frame(PAGES[:1], "page_id long, url string, html string")
    write_warc(pages, f"{tmp_path}/one")
    assert read_warc(spark, f"{tmp_path}/one").count() == 1
    write_warc(pages.where("false"), f"{tmp_path}/none")
    assert read_warc(spark, f"{tmp_path}/none").count() == 0


def test_shards_have_equal_sizes_for_spread_ids(frame, spark, tmp_path):
    ids = [-(1 << 63), *range(0, 300, 3), 1 << 40, (1 << 63) - 1]
    pages = frame([(i, None, f"{i % 1000:0100d}") for i in ids], "page_id long, url string, html string")
    write_warc(pages, f"{tmp_path}/w", shard_bytes=1000)
    shards = [json.loads(p.read_text())["files"] for p in (tmp_path / "w").glob("shard-*.manifest.json")]
    assert sorted(sum(f["records"] for f in files) for files in shards) == [3, *[10] * 10]
    assert sorted(r.page_id for r in read_warc(spark, f"{tmp_path}/w").collect()) == ids
