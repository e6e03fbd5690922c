"""Resolving "not modified" captures of a web archive.

A revisit holds no page, only headers.  The page is that of the latest earlier
full response for the same canonical URL, if the validators of both agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored body or one connection; a revisit can't change them.
FIXED_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type",
                 "keep-alive", "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade")
#: Captures of one URL are searched in stretches of so many seconds, side by side.
STRETCH_SECONDS = 6 * 3600


def canonical_url(url: Column) -> Column:
    """Host in lower case and path, without scheme, default port, "www.", fragment, tracking terms or a last slash."""
    url = F.regexp_replace(F.btrim(url), "#.*$", "")
    url = F.regexp_replace(url, "(?i)^https?://", "")
    host, rest = F.regexp_extract(url, "^[^/?]*", 0), F.regexp_extract(url, "^[^/?]*(.*)$", 1)
    host = F.regexp_replace(F.regexp_replace(F.lower(host), ":(80|443)$", ""), "^www\\.", "")
    rest = F.regexp_replace(rest, "(?<=[?&])utm_[^&]*(&|$)", "")
    return F.concat(host, F.regexp_replace(rest, "[/?&]+$", ""))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """A row for each revisit (status 304): the response it stands for and its merged headers.

    ``captures`` has ``record_id``, ``url``, ``fetched_at`` (timestamp),
    ``status`` and ``headers`` (map with lower-case names).  Returns
    ``record_id, url, fetched_at, refers_to, outcome, headers``.  ``outcome`` is
    ``resolved``, ``changed`` (validators differ), ``unchecked`` (no validator
    in common) or ``missing`` (no earlier response); ``refers_to`` is set in the
    first case only.  Captures without URL or time match nothing; of responses
    at the same time the one with the largest record_id counts.
    """
    micros = F.unix_micros(F.col("fetched_at").cast("timestamp"))
    full = F.struct("record_id", "headers")
    rows = captures.where("status in (200, 304)").select(
        "record_id", "url", "fetched_at", "status", "headers", canonical_url(F.col("url")).alias("page"), micros.alias("at"),
        F.floor(micros / (STRETCH_SECONDS * 1_000_000)).alias("stretch"))
    rank = F.when(F.col("status") == 200, F.struct("at", "record_id"))
    near = Window.partitionBy("page", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("near", F.max_by(full, rank).over(near))
    last = rows.where("status = 200").groupBy("page", "stretch").agg(F.max_by(full, F.struct("at", "record_id")).alias("last"))
    # The last response before each stretch that holds revisits, over one row a stretch.
    marks = rows.groupBy("page", "stretch").agg(F.lit(1).alias("one")).join(last, ["page", "stretch"], "left")
    earlier = F.last("last", ignorenulls=True).over(Window.partitionBy("page").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1))
    marks = marks.select(F.col("page").alias("p"), F.col("stretch").alias("s"), earlier.alias("far")).where("far is not null")
    found = found.where("status = 304").join(marks, F.expr("page = p and stretch = s"), "left").withColumn("origin", F.when(F.col("page").isNotNull() & F.col("at").isNotNull(), F.coalesce("near", "far")))

    def agrees(name: str) -> Column:
        return F.regexp_replace(F.col("headers")[name], "^W/", "") == F.regexp_replace(F.col("origin.headers")[name], "^W/", "")
    same = F.coalesce(agrees("etag"), agrees("last-modified"))
    outcome = F.when(F.col("origin").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unchecked")
    new = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda k, v: ~k.isin(*FIXED_HEADERS) & v.isNotNull())
    old = F.map_filter("origin.headers", lambda k, v: ~F.array_contains(F.map_keys(new), k))
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched_at", F.when(F.col("outcome") == "resolved", F.col("origin.record_id")).alias("refers_to"), "outcome",
        F.when(F.col("outcome") == "resolved", F.map_concat(old, new)).otherwise(F.col("headers")).alias("headers"))
