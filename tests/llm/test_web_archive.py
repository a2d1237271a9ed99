"""Web archives: every page comes back through the index, and equal payloads are stored once."""

import hashlib

from pawhouse.llm.web_archive import build_index, look_up, matching, url_key, write_archive


def stored(pages, folder):
    pages.repartition(4).write.parquet(str(folder / "pages"))
    return pages.sparkSession.read.parquet(str(folder / "pages"))


def test_round_trip_with_revisits(spark, tmp_path):
    long, odd = "<p>" + "same " * 50, "<p>é 日本 \r\n\r\n WARC/1.1\r\n"
    # Made-up pages: equal payloads, short ones, missing values, a URL with a line break, one URL many times.
    rows = [(k, f"http://Host{k % 7}.example.org:80/a?p={k}", f"<p>{k} {odd}" * (k + 1)) for k in range(40)]
    rows += [(50, "http://b.example/x", long), (49, "http://c.example/x", long), (51, None, long), (52, "no url\nat all", "short"), (53, "", "short"), (54, "http://[bad", None)]
    rows += [(100 + k, "http://hot.example/", f"page {k}" * 20) for k in range(30)] + [(None, "http://n.example/", "n" * 200), (200, "http://n.example/", "n" * 200)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, key string")
    pages = stored(pages, tmp_path)
    index = build_index(spark, write_archive(spark, pages), block_lines=3)
    got = look_up(index, pages).collect()
    assert sorted((r.page_id is None, r.page_id or 0) for r in got) == sorted((r[0] is None, r[0] or 0) for r in rows)
    html = {r[0]: (r[2] or "").encode() for r in rows}
    for r in got:
        assert (r.payload_digest, r.payload_bytes) == (hashlib.sha256(html[r.page_id]).hexdigest(), len(html[r.page_id]))
        assert r.payload == (None if r.record_type == "revisit" else html[r.page_id])
    assert {r.page_id: r.refers_to for r in got if r.record_type == "revisit"} == {50: 49, 51: 49, None: 200}
    some = look_up(index, spark.createDataFrame([("http://hot.example/",), ("http://unknown.example/",)], "url string")).collect()
    assert sorted(r.page_id for r in some) == list(range(100, 130))


def test_repeated_rows_and_an_empty_table(spark, tmp_path):
    pages = stored(spark.createDataFrame([(1, "http://a.example/", "x" * 100)] * 3, "page_id long, url string, html string"), tmp_path)
    got = look_up(build_index(spark, write_archive(spark, pages)), pages).collect()
    assert sorted((r.record_type, r.refers_to or 0) for r in got) == [("response", 0), ("revisit", 1), ("revisit", 1)]
    assert look_up(build_index(spark, write_archive(spark, pages.limit(0))), pages).count() == 0


def test_keys_and_binary_search(spark):
    urls = spark.createDataFrame([("https://User@WWW.Example.org:8080/A?b=1#c",), ("//x.y",), ("plain",), (None,)], "url string")
    assert [r[0] for r in urls.select(url_key(urls.url)).collect()] == ["org,example,www:8080)/A?b=1#c", "y,x)", ")plain", ""]
    lines = ["a 1", "b 1", "b 2", "b,c 1"]
    assert [matching(lines, k) for k in ("b", "a", "z", "")] == [["b 1", "b 2"], ["a 1"], [], []]
