"""URL verdicts against a plain reading of the rules; mined rules on invented labels."""

from __future__ import annotations

from starmart.llm.url_filter import RULES, judge_urls


def plain(url: str | None) -> tuple[str, str, str | None]:
    rest = url.partition("://")[2] if url and "://" in url else ""
    cut = min([len(rest), *(rest.index(c) for c in "/?#" if c in rest)])
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path


URLS = [None, "", "no scheme", "http://", "HTTP://A.Example.NET/en/x?y=/de/#z", "http://a.net", "http://a.net/", "x://É.ORG/fr/1",
        "http://example.com/de/", "http://notexample.com/de/", "http://b.org?u=http://c.net/", "a://b://c.net/d", "http://net/\nx",
        "https://m.org#frag/fr/"]


def test_rules(spark):
    pages = spark.createDataFrame([(i % 5, u, "extra") for i, u in enumerate(URLS * 2)], "page_id bigint, url string, host string")
    labels = spark.createDataFrame([], "page_id bigint, bad boolean")
    got = judge_urls(pages, labels).collect()
    assert sorted(map(repr, ((r["host"], r["path"], r["rule"]) for r in got))) == sorted(map(repr, map(plain, URLS * 2)))
    assert all(r["verdict"] == next((x.verdict for x in RULES if x.host + x.path == r["rule"]), "allow") for r in got)


def test_mined_rules(spark):
    # Invented: pages under /offers/ of one domain are bad, each token alone is not.
    urls = [(f"http://w{i % 7}.shop.org/{'offers' if i % 2 else 'about'}/{i}", i % 2 == 1) for i in range(100)]
    urls += [(f"http://w{i % 7}.city.org/offers/{i}", False) for i in range(100)]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)], "page_id bigint, url string")
    labels = spark.createDataFrame([(i, bad) for i, (_, bad) in enumerate(urls)], "page_id bigint, bad boolean")
    got = {r["page_id"]: r["verdict"] == "block" for r in judge_urls(pages, labels).collect()}
    assert got == {i: bad for i, (_, bad) in enumerate(urls)}


def test_any_label_or_path_part_teaches(spark):
    """Invented: a label inside the host, a deep path part and one with a digit mark bad pages; long paths recur."""
    deep = "/".join(f"part{i}" for i in range(30))
    urls = [(f"http://www.casino-win.s{i}.org/p{i}", True) for i in range(60)] + [(f"http://a{i}.org/b/c/d/e/f{i}/pills", True) for i in range(60)]
    urls += [(f"http://b{i}.org/top10/{i}", True) for i in range(60)] + [(f"http://www.s{i}.org/b/c/d/e/{i}", False) for i in range(200)]
    urls += [(f"http://long.org/{deep}", False)] * 60
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)], "page_id bigint, url string")
    labels = spark.createDataFrame([(i, bad) for i, (_, bad) in enumerate(urls)], "page_id bigint, bad boolean")
    got = {r["page_id"]: r["verdict"] == "block" for r in judge_urls(pages, labels, ()).collect()}
    assert got == {i: bad for i, (_, bad) in enumerate(urls)}


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id bigint, url string"), spark.createDataFrame([], "page_id bigint, bad boolean")).count() == 0
