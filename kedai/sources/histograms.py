"""Saved GoFood metric responses (date-histogram search results).

The bucket array sits at different depths in different responses.  Wanted is the
first member named ``buckets`` that holds an array, searched depth-first in
written order.  That is the first such member in the text of the response, so
Spark's own JSON functions find and read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Metrics whose bucket value is the document count rather than a sum.
COUNT_METRICS = ("orders", "cancellations")


def _bucket(members: Column) -> Column:
    """Key, document count and value of a bucket, given its members in written order.

    The value is that of the first member that is an object with a ``value``.
    """
    valued = F.filter(F.map_values(members), lambda m: F.try_variant_get(m, "$.value", "variant").isNotNull())
    return F.struct(F.try_variant_get(members["key"], "$", "bigint").alias("key"),
                    F.try_variant_get(members["doc_count"], "$", "bigint").alias("doc_count"),
                    F.try_variant_get(F.get(valued, 0), "$.value", "double").alias("value"))


def parsed_response(body: Column) -> Column:
    """Struct of status, total, has_buckets and buckets for a response body."""
    # Rewritten by Spark, a response has no spaces between its parts, and quotes inside of names and texts are escaped.
    first = F.when(F.get_json_object(body, "$").isNotNull(), F.get_json_object(body, "$.responses[0]"))
    found = F.regexp_extract(first, r'(?s)[{,]"buckets":(\[.*)', 1)
    members = F.transform(F.from_json(found, "array<string>"), lambda b: F.from_json(b, "map<string,variant>"))
    total = F.coalesce(F.get_json_object(first, "$.hits.total.value"), F.get_json_object(first, "$.hits.total"))
    return F.struct(F.get_json_object(first, "$.status").try_cast("int").alias("status"),
                    total.try_cast("decimal(38,6)").try_cast("bigint").alias("total"), (found != "").alias("has_buckets"),
                    F.when(found != "", F.transform(members, _bucket)).alias("buckets"))


def response_status(body: Column) -> Column:
    """Status of the first response element."""
    return F.get_json_object(body, "$.responses[0].status").try_cast("int")


def flatten_histograms(responses: DataFrame) -> DataFrame:
    """One row per bucket with a usable key of every successful response."""
    ok = responses.where(response_status(F.col("body")) == 200)
    parsed = ok.select("response_id", "store_id", "metric", parsed_response(F.col("body")).alias("p"))
    parsed = parsed.where(F.col("p.status") == 200)
    exploded = parsed.select("response_id", "store_id", "metric",
                             F.posexplode("p.buckets").alias("idx", "b"))
    value = F.when(F.col("metric").isin(*COUNT_METRICS), F.col("b.doc_count").cast("double")) \
        .otherwise(F.col("b.value"))
    return exploded.where(F.col("b.key").isNotNull() & (F.col("b.key") != 0)).select(
        "response_id", F.col("idx").cast("int"), "store_id", "metric", F.col("b.key").alias("key"),
        value.alias("value"))
