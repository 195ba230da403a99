import random
import re

from pyspark.sql import functions as F

from kassa.llm import url_rules


def by_hand(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_verdicts_match_a_plain_search(spark):
    rng = random.Random(1)
    rules = [*url_rules.RULES, ("a.example.net", "/en/x", "block"), ("com", "", "block"), ("example.com", "/de/a/", "allow")]
    hosts = ["example.net", "A.Example.Net", "b.a.example.net", "example.com", "x.org", "net", "xnet", "org.net", "example.net.com", "é.org", "a..net"]
    paths = ["", "/", "/en/", "/en/x1", "/de/", "/de/a/b", "/fr/?q=/en/", "/fr", "/EN/", "?x", "#/en/"]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(300)]
    urls += [None, "", "example.net/en/", "://", "x://?", "https://example.net/en/" + "y" * 5000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("rule", F.lit("clash"))
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    rows = url_rules.apply_rules(pages, table).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == {i: by_hand(u, rules) for i, u in enumerate(urls)}
    assert len(rows) == len(urls)


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id int, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert [r["verdict"] for r in url_rules.apply_rules(pages, none).collect()] == ["allow"]
    some = spark.createDataFrame(list(url_rules.RULES), none.schema)
    assert url_rules.apply_rules(pages.limit(0), some).count() == 0
