import pyarrow as pa
import pytest

from liqscope.llm import url_examples, url_filter

ODD = [None, "", "no scheme/en/", "://", "HTTP://WWW.Example.COM:80/en/x?y#z", "https://www.example.com/en/1", "http://a.example.com/en/",
       "http://example.com/de/", "http://example.com", "http://badexample.com/en/", "http://x.net/es/a", "http://x.net/en/", "http://net/fr/",
       "a://b://c/d", "http://é.org/ä\nb?c", "http://x.com?/en/", "http://x.org#/a/b"]


def plain_verdict(url, rules):
    """Host, path and the longest fitting rule, by string methods."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
        path = path[:min((path.index(c) for c in "?#" if c in path), default=len(path))]
    fits = [r for r in rules if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    best = max(fits, key=lambda r: (len(r[1]) + len(r[2]), len(r[1])), default=None)
    return host, path, best and best[1] + best[2], best and best[0]


def test_rules_decide_before_the_model(spark):
    pages = spark.createDataFrame(list(enumerate(ODD)), "page_id long, url string")
    model = url_filter.train(url_examples.BLOCKED, url_examples.ALLOWED)
    for r in url_filter.judge(pages, model).collect():
        host, path, rule, verdict = plain_verdict(ODD[r.id], url_filter.RULES)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or ("block" if r.score >= 0.5 else "allow"))
        assert (r.score is None) == (rule is not None)


def test_held_out_examples_are_mostly_told_apart():
    missed = wrong = 0
    for fold in range(8):
        part = lambda urls, own: [u for i, u in enumerate(urls) if (i % 8 == fold) == own]
        model = url_filter.train(part(url_examples.BLOCKED, False), part(url_examples.ALLOWED, False))
        flags = lambda urls: model.probability(pa.array([" {} {} ".format(*url_filter.split_url(u)) for u in urls])) >= 0.5
        missed += (~flags(part(url_examples.BLOCKED, True))).sum()
        wrong += flags(part(url_examples.ALLOWED, True)).sum()
    assert missed <= 0.35 * len(url_examples.BLOCKED) and wrong <= 0.05 * len(url_examples.ALLOWED)


def test_one_class_and_long_urls():
    urls = pa.array([" a.org / ", "x" * 5_000_000, ""])
    assert url_filter.train([], ["http://a.org"]).probability(urls) == pytest.approx([0, 0, 0], abs=1e-9)
    assert url_filter.train(["http://a.org"], []).probability(urls) == pytest.approx([1, 1, 1])


def test_clashing_columns_and_empty_table(spark):
    model = url_filter.train(url_examples.BLOCKED, url_examples.ALLOWED)
    names = "page_id string, url string, host int, path int, rule int, score int, verdict int, id int, found int, said int"
    row = ("p", "http://best-casino.org/") + (1,) * 8
    found = url_filter.judge(spark.createDataFrame([row, row], names), model).collect()
    assert [(r.id, r.host, r.verdict) for r in found] == [("p", "best-casino.org", "block")] * 2
    assert url_filter.judge(spark.createDataFrame([], names), model).count() == 0


def test_registered_report_has_one_row_a_page(spark, tmp_path):
    spark.createDataFrame([(i, u) for i, u in enumerate(ODD)], "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = url_filter.judged_urls(spark, str(tmp_path)).collect()
    assert sorted(r.page_id for r in rows) == list(range(len(ODD))) and {r.verdict for r in rows} == {"allow", "block"}
