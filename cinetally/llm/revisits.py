"""Resolving the not-modified records of web archives.

A crawler that asks for a page again and hears that it hasn't changed stores a *revisit* record
without the page. To read it, one needs the latest earlier full response for the same address,
if the validators (entity tag or modification date) show that it is still the same page. Its
headers are then brought up to date with those that a not-modified answer may change.

The search is an as-of join by canonical address and time. Rows are range-partitioned on both, so
an address that a third of all records share is spread over many tasks.

Input columns: ``record_id``, ``url``, ``captured_at``, ``kind`` (``response`` or ``revisit``),
``status`` and ``headers`` (array of ``name, value``). Others are ignored.

Defined results for odd rows: a revisit without an address or time, or with no earlier full
response, isn't resolved; a response captured at the same time counts as earlier, and of several
the one with the greatest id; repeated revisits each give a row; null headers count as none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.operators.running import running_aggregate

#: Headers that describe the message or the connection, not the stored page.
NOT_UPDATED = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
HEADERS = "array<struct<name:string,value:string>>"


def canonical_url(url: Column) -> Column:
    """An address without scheme, ``www.``, default port and fragment, its host in lower case, its
    query parameters in order, and no slash at the end. Null if it doesn't read as an address."""
    parts = r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[Ww]{3}\.)?([^/?#]*?)(?::(?:80|443))?([/?][^#]*)?(?:#.*)?$"
    host, rest = F.lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)
    path = F.regexp_replace(F.substring_index(rest, "?", 1), "/+$", "")
    query = F.regexp_extract(rest, r"\?(.*)$", 1)
    ordered = F.array_join(F.sort_array(F.split(query, "&")), "&")
    canonical = F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), ordered)).otherwise(""))
    return F.when(canonical != "", canonical)


def _header(headers: str, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: h["name"] == name), 0)["value"]


def _strong(tag: Column) -> Column:
    return F.regexp_replace(F.trim(tag), "^W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``record_id, canonical_url, captured_at, outcome, response_id, headers`` for every revisit.

    ``outcome`` is ``resolved``, ``changed`` (the validators differ), ``unvalidated`` (there is no
    validator on both sides) or ``no response``. Only resolved ones have a ``response_id``, where
    the page is, and merged headers.
    """
    lowered = F.transform(
        F.coalesce(F.col("headers"), F.array().cast(HEADERS)),
        lambda h: F.struct(F.lower(h["name"]).alias("name"), h["value"].alias("value")),
    )
    rows = records.select(
        "record_id",
        "captured_at",
        canonical_url(F.col("url")).alias("canonical_url"),
        (F.col("kind") == "revisit").alias("is_revisit"),
        (F.col("status") == 200).alias("is_full"),
        lowered.alias("headers"),
    ).withColumn(
        "full",
        F.when(
            ~F.col("is_revisit") & F.col("is_full") & F.col("captured_at").isNotNull(),
            F.struct("captured_at", "record_id", "headers"),
        ),
    )
    # The latest of the earlier responses is the greatest one.
    placed = running_aggregate(
        rows, "canonical_url", ["captured_at", "is_revisit", "record_id"], "full", "max", before="earlier", after="_after"
    ).where("is_revisit")
    tag, stored_tag = _header("headers", "etag"), _header("earlier.headers", "etag")
    date, stored_date = _header("headers", "last-modified"), _header("earlier.headers", "last-modified")
    outcome = (
        F.when(F.col("earlier").isNull() | F.col("canonical_url").isNull() | F.col("captured_at").isNull(), "no response")
        .when(tag.isNotNull() & stored_tag.isNotNull(), F.when(_strong(tag) == _strong(stored_tag), "resolved").otherwise("changed"))
        .when(date.isNotNull() & stored_date.isNotNull(), F.when(date == stored_date, "resolved").otherwise("changed"))
        .otherwise("unvalidated")
    )
    updates = F.filter("headers", lambda h: ~h["name"].isin(*NOT_UPDATED))
    merged = F.concat(
        F.filter("earlier.headers", lambda h: ~F.array_contains(F.col("updates.name"), h["name"])), F.col("updates")
    )
    resolved = F.col("outcome") == "resolved"
    return (
        placed.withColumn("outcome", outcome)
        .withColumn("updates", updates)
        .select(
            "record_id",
            "canonical_url",
            "captured_at",
            "outcome",
            F.when(resolved, F.col("earlier.record_id")).alias("response_id"),
            F.when(resolved, merged).alias("headers"),
        )
    )
