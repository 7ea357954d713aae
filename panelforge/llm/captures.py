"""Web archive captures that only say "not modified".

A crawler that asks for a page again may get status 304 and no content.  Such a
revisit record stands for the latest full response captured before it, if their
validators agree.  Its headers bring some of the stored ones up to date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored body or one connection; a 304 response doesn't replace them.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
)
# Captures of one address are carried forward across spans of this length, each put in order by itself.
SPAN = "1 day"


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page: no scheme, user, ``www``, default port, fragment or closing slash; sorted query."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), r"^www[0-9]*\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda x: x != "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _named(headers: Column) -> Column:
    """Headers with lower-case names; the last of repeated names counts."""
    pairs = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    lower = F.transform(pairs, lambda x: F.struct(F.lower(F.trim(x["key"])).alias("key"), x["value"].alias("value")))
    last = F.filter(lower, lambda x, i: ~F.exists(F.slice(lower, i + 2, F.size(lower)), lambda y: y["key"] == x["key"]))
    return F.map_from_entries(last)


def _agrees(name: str) -> Column:
    """Whether a validator is the same in both records or missing in one; weak and strong tags compare alike."""
    plain = lambda x: F.regexp_replace(F.trim(x[name]), "^W/", "")
    return F.coalesce(plain(F.col("headers")) == plain(F.col("stored")), F.lit(True))


def resolve_revisits(records: DataFrame, span: str = SPAN) -> DataFrame:
    """What each capture stands for.

    ``records`` needs ``record_id`` (unique), ``url``, ``captured_at``, ``status`` and
    ``headers`` (a map); other columns are ignored.  Returns ``record_id, url_key,
    captured_at, outcome, response_id, headers``.

    ``outcome`` is ``full`` for a response with content, ``resolved`` for a 304 that stands
    for ``response_id``, ``changed`` if the latest earlier response has another ETag or
    Last-Modified, and ``unmatched`` if there is no earlier one.  Only status 200
    is a full response; what else isn't a 304 is ``other``.  Header names are in
    lower case; a resolved record has the stored headers with those of the 304 that may replace them.
    Of responses at the same time the largest ``record_id`` is the latest, and a
    304 at that very time doesn't see them.  Records without a url or a time are ``unmatched``
    if they are a 304.

    The join runs over ids and times.  Each address and ``span`` of time is a
    group of its own that learns the last response before it, so an address with
    very many captures spreads over many tasks.
    """
    rows = records.select(
        F.col("record_id").cast("long"), canonical_url(F.col("url")).alias("url_key"), F.col("captured_at").cast("timestamp"), F.col("status").cast("int"), _named(F.col("headers")).alias("headers")
    )
    full, unmodified = F.col("status") == 200, F.col("status") == 304
    light = rows.where(full | unmodified).where("url_key is not null and captured_at is not null").select(
        "record_id", "url_key", "captured_at", F.window("captured_at", span)["start"].alias("span"), F.when(full, F.struct("captured_at", "record_id")).alias("response")
    )
    spans = light.groupBy("url_key", "span").agg(F.max("response").alias("last"))
    earlier = Window.partitionBy("url_key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("url_key", "span", F.max("last").over(earlier).alias("carried"))
    before = Window.partitionBy("url_key", "span").orderBy(F.unix_micros("captured_at")).rangeBetween(Window.unboundedPreceding, -1)
    found = (
        light.withColumn("seen", F.max("response").over(before))
        .where("response is null")
        .join(carried, ["url_key", "span"])
        .select("record_id", F.coalesce("seen", "carried")["record_id"].alias("response_id"))
    )
    stored = rows.where(full).select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored"))
    joined = rows.where(unmodified).join(found, "record_id", "left").join(stored, "response_id", "left")
    outcome = F.when(F.col("response_id").isNull(), "unmatched").when(_agrees("etag") & _agrees("last-modified"), "resolved").otherwise("changed")
    newer = F.map_filter("headers", lambda k, v: ~k.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda k, v: ~F.map_contains_key(newer, k)), newer)
    columns = ["record_id", "url_key", "captured_at"]
    revisits = joined.withColumn("outcome", outcome).select(
        *columns, "outcome", F.when(F.col("outcome") == "resolved", F.col("response_id")).alias("response_id"), F.when(F.col("outcome") == "resolved", merged).otherwise(F.col("headers")).alias("headers")
    )
    rest = rows.where(~F.coalesce(unmodified, F.lit(False)))
    return revisits.union(rest.select(*columns, F.when(full, "full").otherwise("other"), F.when(full, F.col("record_id")), "headers"))
