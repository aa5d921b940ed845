from tradewatch.llm.host_reputation import judge_urls, registered_domains
from pyspark.sql import functions as F

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow")]


def _judge(spark, urls, **more):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").withColumn("host", F.lit("own"))
    return {r["page_id"]: r for r in judge_urls(pages, RULES, **more).collect()}


def test_hosts_paths_and_rules(spark):
    urls = ["http://A.Example.org/es/1?x=/en/", "https://example.org/en/12#top", "ftp://badexample.org/es/", None, "no scheme",
            "x://", "http://é.COM/fr/a", "http://org", "a://b://c/d", "http://shop.com?/fr/", "http://example.org/en/2"]
    got = _judge(spark, urls)
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(len(urls))] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"),
        ("badexample.org", "/es/", "org/"), ("", "", None), ("", "", None), ("", "", None), ("é.com", "/fr/a", "com/fr/"),
        ("org", "", None), ("b:", "//c/d", None), ("shop.com", "", None), ("example.org", "/en/2", "org/")]
    assert got[0]["verdict"] == "block" and got[10]["verdict"] == "allow"
    assert {r["verdict"] for r in got.values()} == {"allow", "block"}


def test_reputation_follows_host_then_domain(spark):
    urls, bad = [], []
    for host, blocked, many in (("bad.a.net", 38, 40), ("good.a.net", 1, 40), ("x.spam.net", 60, 60), ("y.b.net", 0, 60)):
        urls += [f"http://{host}/{i}" for i in range(many)]
        bad += [i < blocked for i in range(many)]
    urls += ["http://bad.a.net/new", "http://good.a.net/new", "http://new.spam.net/", "http://new.b.net/"]
    flags = F.get(F.array(*[F.lit(b) for b in bad]), F.col("page_id").cast("int"))
    got = _judge(spark, urls, bad=flags)
    assert [got[i]["verdict"] for i in (200, 201)] == ["block", "allow"]
    assert got[202]["blocked_share"] > got[203]["blocked_share"]


def test_sites_under_a_public_suffix_are_apart(spark):
    suffixes = spark.createDataFrame([("uk",), ("co.uk",), ("*.ck",), ("!www.ck",)], "rule string")
    domains = {"a.shop.co.uk": ("shop.co.uk", "co.uk"), "shop.co.uk:80": ("shop.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"),
               "x.bbc.uk": ("bbc.uk", "uk"), "a.b.c.ck": ("b.c.ck", "c.ck"), "a.www.ck": ("www.ck", "ck"),
               "a.b.net": ("b.net", "net"), "": ("", "")}
    hosts = spark.createDataFrame([(h,) for h in domains], "host string")
    assert {r["host"]: (r["domain"], r["suffix"]) for r in registered_domains(hosts, suffixes).collect()} == domains
    urls = [f"http://{h}.co.uk/{i}" for h in ("a.spam", "b.good") for i in range(60)] + ["http://new.spam.co.uk/", "http://new.good.co.uk/"]
    flags = F.when(F.col("page_id") < 120, F.col("page_id") < 60)
    got = _judge(spark, urls, bad=flags, public_suffixes=suffixes)
    assert got[120]["blocked_share"] > got[121]["blocked_share"]


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id bigint, url string"), RULES).count() == 0
