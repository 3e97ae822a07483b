"""Resolving "not modified" captures of a web archive to the response they refer to.

A crawler that meets an unchanged page stores a revisit record (HTTP 304) without
a body. Each revisit is joined to the latest earlier full response of the same
canonical URL; its validators must not contradict that response, and its headers
update the stored ones where HTTP caching rules permit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a 304 response that never replace stored ones: they describe the connection or the stored body.
FIXED_HEADERS = (
    "connection", "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection",
    "te", "trailer", "transfer-encoding", "upgrade", "content-encoding", "content-length", "content-range", "content-type",
)
#: Query parameters that only track where a visitor came from.
TRACKING = r"^(utm_[a-z]+|gclid|fbclid|ref)(=|$)"
#: Captures are cut into this many spans of time, so that one busy URL is never one task's work.
TIME_SPANS = 64


def canonical_url(url: Column) -> Column:
    """The URL without what does not change the page: scheme, case of the host, default port, tracking parameters and their order, fragment, final slash."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    rest = F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~F.lower(p).rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def plain_headers(headers: Column) -> Column:
    """Headers under lower-case names; of a name given twice, the last value."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"]))


def merged_headers(old: Column, new: Column) -> Column:
    """Stored headers updated with those of a 304 response, except FIXED_HEADERS."""
    allowed = F.map_filter(new, lambda k, v: ~k.isin(*FIXED_HEADERS))
    return F.map_concat(F.map_filter(old, lambda k, v: ~F.map_contains_key(allowed, k)), allowed)


def validator_check(old: Column, new: Column) -> Column:
    """How a revisit's validators compare with the response's: 'etag', 'last-modified', 'none' (nothing to compare) or 'changed'."""
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    day = lambda h: h["last-modified"]
    by_tag = F.when(tag(old) == tag(new), "etag").when(tag(old) != tag(new), "changed")
    by_day = F.when(day(old) == day(new), "last-modified").when(day(old) != day(new), "changed")
    return F.coalesce(by_tag, by_day, F.lit("none"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url_key, captured_at, source_id, validator, resolved, headers, digest.

    ``captures`` needs record_id, url, captured_at, status, headers
    (map<string,string>) and digest (of the body); status 304 marks revisits,
    200 full responses, and others take no part. source_id is the latest full
    response with an earlier (captured_at, record_id). Without one, or when the
    validators contradict it, the revisit stays unresolved: null digest, own
    headers. Rows without url or time cannot be placed and stay unresolved.
    Repeated rows are resolved alike, as often as they occur.
    """
    headers = plain_headers(F.col("headers"))
    rows = captures.where(F.col("status").isin(200, 304)).select("record_id", "captured_at", "status", "digest", headers.alias("headers"), canonical_url(F.col("url")).alias("url_key"))
    placed = rows.where("url_key is not null and captured_at is not null and record_id is not null")
    moment = F.unix_micros(F.col("captured_at").cast("timestamp")).cast("double")
    cuts = sorted(set(placed.select(moment.alias("t")).approxQuantile("t", [i / TIME_SPANS for i in range(1, TIME_SPANS)], 0.2 / TIME_SPANS)))
    span = F.size(F.filter(F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<double>"), lambda c: c < moment))
    source = F.when(F.col("status") == 200, F.struct("captured_at", "record_id", "headers", "digest"))
    placed = placed.withColumn("span", span)

    # The latest response of each span, carried into the later spans of its URL: at most TIME_SPANS rows a URL.
    latest = placed.groupBy("url_key", "span").agg(F.max_by(source, F.when(F.col("status") == 200, F.struct("captured_at", "record_id"))).alias("latest"))
    earlier = Window.partitionBy("url_key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select("url_key", "span", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    within = Window.partitionBy("url_key", "span").orderBy("captured_at", "record_id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = placed.withColumn("own", F.last(source, ignorenulls=True).over(within)).where("status = 304").join(carried, ["url_key", "span"])
    found = found.withColumn("source", F.coalesce("own", "carried"))

    check = F.when(F.col("source").isNotNull(), validator_check(F.col("source.headers"), F.col("headers")))
    resolved = F.coalesce(F.col("validator") != "changed", F.lit(False))
    out = found.withColumn("validator", check).select(
        "record_id", "url_key", "captured_at", F.col("source.record_id").alias("source_id"), "validator", resolved.alias("resolved"),
        F.when(resolved, merged_headers(F.col("source.headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"), F.when(resolved, F.col("source.digest")).alias("digest"),
    )
    lost = rows.where("status = 304 and (url_key is null or captured_at is null or record_id is null)")
    return out.unionByName(lost.select("record_id", "url_key", "captured_at", "headers", F.lit(False).alias("resolved")), allowMissingColumns=True)
