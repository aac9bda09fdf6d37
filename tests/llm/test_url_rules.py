import os
import re

from railyard.llm import url_rules
from tests.conftest import tables_dir


def _expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in url_rules.RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, None)


def test_rules(spark):
    urls = ["http://A.NET/x", "https://net/", "https://net", "http://internet/", "http://w.example.net/en/1?a#b", None, "", "net/",
            "http://example.com/de/", "http://example.com/de", "http://x.org/fr/://y.net/", "http://é.net/\n?", "http://e.com?/de/",
            "http://a.net://b/"]
    pages = spark.createDataFrame([(k, u, None) for k, u in enumerate(urls)], "page_id long, url string, html string")
    for r in url_rules.judge_urls(pages).collect():
        host, path, rule, verdict = _expected(urls[r.page_id])
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or "allow")
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_hosts_that_link_to_blocked_hosts_are_blocked(spark):
    def page(host, *links):  # invented addresses
        return f"https://{host}/a", "".join(f"<a href='//{x}/'>x</a>" for x in links) + "<a href='/own'>own</a>"
    pages = [page("bad.net"), page("farm.com", "bad.net", "bad.net"), page("feeder.com", "farm.com"), page("plain.com", "good.org"),
             page("good.org", "fair.com"), page("fair.com", "bad.net", "good.org"), page("good.org", "fair.com")]
    pages = [(k, *p) for k, p in enumerate(pages)]
    rules = [("bad.net", "/", "block"), ("good.org", "/", "allow")]
    rows = url_rules.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    got = {r.host: r.verdict for r in rows}
    assert got == {"bad.net": "block", "farm.com": "block", "feeder.com": "block", "plain.com": "allow",
                   "good.org": "allow", "fair.com": "allow"}


def test_a_verdict_does_not_depend_on_unrelated_hosts(spark):
    chain = [(f"c{k}.com", f"c{k + 1}.com") for k in range(8)]  # invented addresses; c8.com is blocked
    others = [(f"from{k}.com", f"bad{k}.net") for k in range(10_000)]
    links = [*chain, *others, ("c8.com", None), *((b, None) for _, b in others)]
    pages = [(k, f"https://{a}/", f"<a href='//{b}/'>x</a>" if b else "") for k, (a, b) in enumerate(links)]
    rules = [("c8.com", "/", "block"), ("net", "/", "block")]
    rows = url_rules.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    got = {r.host: r for r in rows.filter("host like 'c%'").collect()}
    for k in range(8):
        assert got[f"c{k}.com"].verdict == "block" and abs(got[f"c{k}.com"].distrust - 0.85 ** (8 - k)) < 1e-9


def test_hosts_in_a_cycle_get_all_that_reaches_them(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "a string, b string, share double")
    got = dict(url_rules.propagate(edges, spark.createDataFrame([("a", 1.0)], "host string, weight double")).collect())
    assert abs(got["a"] - 0.85 ** 2 / (1 - 0.85 ** 2)) < 1e-4 and abs(got["b"] - 0.85 / (1 - 0.85 ** 2)) < 1e-4


def test_pages(spark):
    for scale in ("sf0.01", "odd"):
        urls = spark.read.parquet(os.path.join(tables_dir(scale), "pages.parquet")).select("page_id", "url").collect()
        rows = url_rules.run_url_verdicts(spark, tables_dir(scale)).collect()
        assert sorted(str((r.page_id, r.host, r.path, r.rule)) for r in rows) == sorted(
            str((r.page_id, *_expected(r.url)[:3])) for r in urls)
