"""URL verdicts against a scan of all rules."""

import random
import re

from tillroll.llm import urls
from tillroll.llm.urls import judge_urls


def expected(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in rules if r[0] and ("." + host).endswith("." + r[0]) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]), default=(None, None, "allow"))
    return host, path, best[0] and best[0] + best[1], best[2]


def test_verdicts_match_a_scan_of_all_rules(spark, monkeypatch):
    monkeypatch.setattr(urls, "BLOCK_ROWS", 150)  # many blocks, with one host in several
    draw = random.Random(4)
    hosts = ["com", "a.com", "b.a.com", "ab.com", "net", "x.net", "EXAMPLE.com", "é.org", "b.a.com.", "", "e a.com", "x.net y", "a.com ", "!.com", "a-b.com", " net", "a\x01.a.com"]
    paths = ["", "/", "/en", "/en/", "/en/x", "/e", "/fr/y", "/é/"]
    rules = [(h.lower(), p, draw.choice(["allow", "block"])) for h in hosts for p in paths if draw.random() < 0.4]
    pages = [None, "", "no scheme", "http:/a.com", "://a.com/en/", "x://y://a.com", "http://a.com?/en/", "http://a.com/en/\nz#q"]
    pages += [f"http://{draw.choice(hosts)}{draw.choice(paths)}{draw.choice(['', '?q=/en/', '#z', 'more'])}" for _ in range(1200)]
    pages += ["http://b.a.com/en/hot"] * 900
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string").repartition(5)
    got = judge_urls(table, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(pages)
    assert {r.page_id: tuple(r[1:]) for r in got} == {n: expected(u, rules) for n, u in enumerate(pages)}


def test_odd_tables(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("com", "/", "block"), (None, "/", "block")], "host string, path string, verdict string")
    empty = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(empty, rules).count() == 0
    pages = spark.createDataFrame([(None, "http://com/", "k"), (None, "http://com/", "k"), (3, "x://" + "a." * 20_000 + "com/", "k")], "id long, link string, key string")
    assert [r.verdict for r in judge_urls(pages, rules, id_col="id", url_col="link").collect()] == ["block"] * 3
    assert [r.verdict for r in judge_urls(pages, rules.limit(0), "block", "id", "link").collect()] == ["block"] * 3
