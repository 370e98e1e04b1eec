from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cinetally.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, kind string, status int, headers array<struct<name:string,value:string>>, full string"
START = datetime(2024, 1, 1)


def record(number, url, hour, kind, status=200, **headers):
    time = None if hour is None else START + timedelta(hours=hour)
    return number, url, time, kind, status, [(k.replace("_", "-"), v) for k, v in headers.items()], "extra"


def resolve(spark, rows):
    found = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    return {r.record_id: (r.outcome, r.response_id) for r in found}, found


def test_validators_and_headers(spark):
    rows = [
        record(1, "http://A.org/x", 0, "response", ETag='"1"', Content_Length="90", Cache_Control="no-cache", Server="s"),
        record(2, "https://www.a.org:443/x/#top", 1, "revisit", 304, etag='W/"1"', Content_Length="0", Cache_Control="max-age=9"),
        record(3, "http://a.org/x", 2, "revisit", 304, ETag='"2"'),
        record(4, "http://a.org/x", 3, "revisit", 304),
        record(5, "http://a.org/x", 4, "response", 404, ETag='"1"'),
        record(6, "http://a.org/x", 5, "revisit", 304, ETag='"1"'),
        record(7, "http://a.org/new", 5, "revisit", 304, ETag='"1"'),
        record(8, None, 5, "revisit", 304, ETag='"1"'),
        record(9, "http://a.org/x", None, "revisit", 304, ETag='"1"'),
    ]
    outcomes, found = resolve(spark, rows)
    assert outcomes == {
        2: ("resolved", 1), 3: ("changed", None), 4: ("unvalidated", None), 6: ("resolved", 1),
        7: ("no response", None), 8: ("no response", None), 9: ("no response", None),
    }
    merged = {h.name: h.value for r in found if r.record_id == 2 for h in r.headers}
    assert merged == {"etag": 'W/"1"', "content-length": "90", "cache-control": "max-age=9", "server": "s"}


def test_matches_a_row_by_row_search_with_a_hot_address(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        url = "http://hot.org/" if rng.random() < 0.4 else f"http://a.org/{rng.randint(0, 30)}"
        kind = rng.choice(["response", "revisit"])
        rows.append(record(i, url, rng.randint(0, 100), kind, 200 if kind == "response" else 304, ETag=str(rng.randint(0, 1))))
    outcomes, _ = resolve(spark, rows)
    for number, url, time, kind, _, headers, _ in rows:
        if kind == "revisit":
            earlier = [r for r in rows if r[3] == "response" and r[1] == url and r[2] <= time]
            last = max(earlier, key=lambda r: (r[2], r[0]), default=None)
            expected = ("no response", None) if last is None else ("resolved", last[0]) if last[5] == headers else ("changed", None)
            assert outcomes[number] == expected


def test_canonical_urls(spark):
    urls = ["HTTP://WWW.Ab.org:80/P/?b=2&a=1#x", "https://ab.org/P?a=1&b=2", "http://ab.org", "http://ab.org/", "", None, "http://ab.org/p#a\nb", "http://ab.org/p\nq", "#x"]
    found = spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()
    assert [r[0] for r in found] == ["ab.org/P?a=1&b=2"] * 2 + ["ab.org"] * 2 + [None, None, "ab.org/p", "ab.org/p\nq", None]


def test_no_records(spark):
    assert resolve(spark, [])[0] == {}


def test_addresses_that_dont_parse_are_not_one_page(spark):
    rows = [
        record(1, "http://a.org/x#1\n2", 0, "response", ETag='"1"'),
        record(2, "http://b.org/y#1\n2", 1, "revisit", 304, ETag='"1"'),
        record(3, "", 0, "response", ETag='"1"'),
        record(4, "#top", 1, "revisit", 304, ETag='"1"'),
        record(5, "http://a.org/x", 2, "revisit", 304, ETag='"1"'),
    ]
    outcomes, _ = resolve(spark, rows)
    assert outcomes == {2: ("no response", None), 4: ("no response", None), 5: ("resolved", 1)}
