from __future__ import annotations

import random

from cinetally.llm.labelled_urls import BLOCKED, ORDINARY, labelled_urls
from cinetally.llm.queries import page_verdicts
from cinetally.llm.urls import judge

RULES = {"net/": "block", "site.net/en/": "allow", "org/fr/": "allow"}


def judged(spark, urls, rules=RULES, labelled=None):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    return [(r.host, r.path, r.rule, r.verdict) for r in sorted(judge(pages, rules, labelled).collect())]


def test_parts_and_the_longest_rule(spark):
    urls = ["HTTP://A.Site.NET/en/x?q#f", "http://site.net/de", "http://net", "http://planet/x", "ftp://m.org/fr/1://2", "http://h?a/b", None, "plain", ""]
    found = judged(spark, urls)
    assert [f[:3] for f in found] == [
        ("a.site.net", "/en/x", "site.net/en/"), ("site.net", "/de", "net/"), ("net", "", None), ("planet", "/x", None),
        ("m.org", "/fr/1://2", "org/fr/"), ("h", "", None), ("", "", None), ("", "", None), ("", "", None),
    ]
    assert [f[3] for f in found if f[2]] == ["allow", "block", "allow"]
    assert {f[3] for f in found} <= {"allow", "block"}


def test_the_model_learns_from_a_small_table(spark):
    rng = random.Random(6)
    url = lambda bad: (f"{rng.choice(['pills', 'casino'] if bad else ['garden', 'museum'])}{rng.randint(0, 99)}.com", f"/{rng.randint(0, 999)}")
    rows = [(*url(i % 2), float(i % 2)) for i in range(200)]
    labelled = spark.createDataFrame(rows, "host string, path string, label double")
    tests = [(i % 2, "http://" + "".join(url(i % 2))) for i in range(60)]
    found = judged(spark, [u for _, u in tests], {}, labelled)
    assert sum((f[3] == "block") == bool(bad) for f, (bad, _) in zip(found, tests, strict=True)) >= 57


def test_without_labels_everything_is_allowed(spark):
    assert judged(spark, ["http://a.com/", None]) == [("a.com", "/", None, "allow"), ("", "", None, "allow")]
    assert judged(spark, []) == []


def test_names_decide_where_no_site_rule_does(spark, workdir):
    # Made-up sites, named in other combinations than the labelled ones.
    ordinary, spam = ["riverside-garden", "thornton", "mothers-kitchen"], ["casino-lounge", "pharmacy-outlet", "poker-arena"]
    places = ["http://{}.example.com/en/1", "https://www.{}.example.org/de/22.html", "http://m.{}.com/es/333/"]
    rows = [(place.format(name), name in spam) for name in ordinary + spam for place in places]
    # Urls that a site rule decides must not sway the others.
    rows += [(f"http://site{i}.example.com/de/{i}", None) for i in range(50)]
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(rows)], "page_id long, url string")
    pages.write.parquet(f"{workdir}/pages.parquet")
    found = {r.page_id: r.verdict for r in page_verdicts(spark, workdir).collect()}
    wrong = [url for i, (url, bad) in enumerate(rows) if bad is not None and (found[i] == "block") != bad]
    assert not wrong


def test_words_that_the_table_lacks(spark):
    """Ordinary sites must get through; of spam in unknown words, some is found by its letters."""
    missing = {w for i, w in enumerate(BLOCKED + ORDINARY) if i % 5 == 2}
    rows = [(f"http://{a}{w}{b}/x/1", w in BLOCKED) for w in missing for a, b in (("", ".com"), ("www.", ".org"), ("go-", ".net"))]
    pages = spark.createDataFrame(rows, "url string, bad boolean")
    found = judge(pages, {}, labelled_urls(spark, missing)).collect()
    blocked = {bad: [r.verdict == "block" for r in found if r.bad is bad] for bad in (True, False)}
    share = {bad: sum(b) / len(b) for bad, b in blocked.items()}
    assert share[False] < 0.2 and share[True] > 1.5 * share[False]
