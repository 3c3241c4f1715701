"""Resolve not-modified captures of a web archive to the response they stand for.

A ``revisit`` record says that a page had not changed and holds no body.  It is matched
to the latest earlier full response of the same canonical URL.  If the revisit names a
validator (entity tag, else modification date) it must be the response's; the result is
then the response with those headers replaced that a not-modified answer may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from creditlens.operators.ranking import BUCKET, stage_in_buckets
from creditlens.session import reliable_checkpoint

#: Headers that a not-modified answer may update in a stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")

#: Revisits of one response that are joined with one copy of it.
REVISITS_PER_COPY = 20_000


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, no default port or fragment, a path, sorted query parameters."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    scheme = F.lower(F.regexp_extract(bare, r"^([A-Za-z][A-Za-z0-9+.-]*)://", 1))
    host = F.lower(F.regexp_extract(bare, r"^[^:/]+://([^/?]*)", 1))
    host = F.when(scheme == "http", F.regexp_replace(host, ":80$", "")).when(
        scheme == "https", F.regexp_replace(host, ":443$", "")).otherwise(host)
    path = F.regexp_extract(bare, r"^[^:/]+://[^/?]*([^?]*)", 1)
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    sorted_query = F.array_join(F.array_sort(F.split(query, "&")), "&")
    return F.when(scheme == "", bare).otherwise(F.concat(
        scheme, F.lit("://"), host, F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query))))


def _lower_names(headers: Column) -> Column:
    """Header names in lower case; of repeated ones the last counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.aggregate(entries, F.create_map().cast("map<string,string>"), lambda found, e: F.map_concat(
        F.map_filter(found, lambda k, _: k != e["key"]), F.map_from_arrays(F.array(e["key"]), F.array(e["value"]))))


def _record_key() -> Column:
    """128 hashed bits of the whole record, whatever the order of its headers: equal for exact copies only."""
    plain = ("record_id", "type", "url", "captured_at", "body")
    # hashes skip NULLs, so it counts too which columns are NULL
    whole = [*plain, F.to_json(F.array_sort(F.map_entries("headers"))), *(F.col(c).isNull() for c in (*plain, "headers"))]
    return F.struct(F.xxhash64(*whole).alias("a"), F.xxhash64(F.lit(1), *whole).alias("b"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id, url, refers_to, outcome, headers, body``.

    ``records`` needs ``record_id``, ``type``, ``url``, ``captured_at``, ``headers``
    (map) and ``body``; only exact copies of a record count once, whatever its id.  ``outcome`` is ``resolved``,
    ``changed`` (another validator; the response is named but not used) or ``missing`` (no
    earlier response, or no URL or time).  Among responses of one moment the largest id counts.

    The match works on slim rows in ranges of (URL, time), each of which starts from the
    last response before it, so a URL with very many captures is spread over ranges.
    Bodies are then sent once, to the revisits they answer; only a response with more than
    ``REVISITS_PER_COPY`` revisits is copied, so that these are spread too.
    """
    records = records.withColumn("key", _record_key())
    headers = F.coalesce(_lower_names(F.col("headers")), F.create_map().cast("map<string,string>"))
    known = records.where("type in ('response', 'revisit') and url is not null and captured_at is not null").select(
        "key", "record_id", canonical_url(F.col("url")).alias("url"), "captured_at", (F.col("type") == "response").alias("full"),
        F.regexp_replace(headers["etag"], "^W/", "").alias("etag"), headers["last-modified"].alias("modified")).distinct()
    # at one moment revisits come first: a response answers only later ones
    order = [F.col(c) for c in ("url", "captured_at", "full", "record_id", "key")]
    ranged = stage_in_buckets(known, order)
    response = F.when(F.col("full"), F.struct("url", "captured_at", "record_id", "key", "etag", "modified"))
    # one row per range
    carried = ranged.groupBy(BUCKET).agg(F.max(response).alias("last")).select(
        BUCKET, F.max("last").over(W.orderBy(BUCKET).rowsBetween(W.unboundedPreceding, -1)).alias("carried"))
    so_far = W.partitionBy(BUCKET, "url").orderBy(*order[1:]).rowsBetween(W.unboundedPreceding, 0)
    match = F.coalesce("match", F.when(F.col("carried.url") == F.col("url"), F.col("carried")))
    changed = F.coalesce(F.when(F.col("etag").isNotNull(), ~F.col("etag").eqNullSafe(F.col("match.etag"))),
                         F.col("modified") != F.col("match.modified"), F.lit(False))
    matched = ranged.withColumn("match", F.last(response, ignorenulls=True).over(so_far)).where("not full").join(
        F.broadcast(carried), BUCKET).withColumn("match", match).select(
        "key", F.col("match.record_id").alias("refers_to"), F.col("match.key").alias("used"), F.when(
            F.col("match").isNull(), "missing").when(changed, "changed").otherwise("resolved").alias("outcome"))
    matched = reliable_checkpoint(matched.withColumn("used", F.when(F.col("outcome") == "resolved", F.col("used"))))

    revisits = records.where("type = 'revisit'").select(
        "key", "record_id", canonical_url(F.col("url")).alias("url"), headers.alias("new_headers")).dropDuplicates(["key"])
    responses = records.where("type = 'response'").select(
        F.col("key").alias("used"), headers.alias("old_headers"), "body").dropDuplicates(["used"])
    # revisits without a response keep their own key, which no response has
    joined = revisits.join(matched, "key", "left").withColumn("used", F.coalesce("used", "key"))
    crowded = reliable_checkpoint(matched.where("used is not null").groupBy("used").agg(
        F.ceil(F.count("*") / REVISITS_PER_COPY).cast("int").alias("copies")).where("copies > 1"))
    match_on = ["used"]
    if not crowded.isEmpty():
        match_on = ["used", "copy"]
        responses = responses.join(crowded, "used", "left").withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.coalesce("copies", F.lit(1)) - 1)))
        joined = joined.join(F.broadcast(crowded), "used", "left").withColumn(
            "copy", F.pmod(F.xxhash64("key"), F.coalesce("copies", F.lit(1))).cast("int"))
    joined = joined.join(responses, match_on, "left")
    updates = F.map_filter("new_headers", lambda name, _: name.isin(*UPDATED_HEADERS))
    merged = F.map_concat(F.map_filter("old_headers", lambda name, _: ~F.array_contains(F.map_keys(updates), name)), updates)
    return joined.select("record_id", "url", "refers_to", F.coalesce("outcome", F.lit("missing")).alias("outcome"),
                         merged.alias("headers"), "body")
