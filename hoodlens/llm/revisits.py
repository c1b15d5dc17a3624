"""Not-modified web captures resolved to earlier full responses.

A crawler that asks for a page again may get only "not modified".  Such a revisit record
has no body; it stands for the latest full response captured before it under the same
canonical URL, if the validators agree.

The search for that response is an as-of join.  It runs per URL and day, with the last
response of earlier days carried in, so a URL with very many captures is spread over as
many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a not-modified answer may update on the stored response.
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
#: Query parameters that do not change a page.
TRACKING = r"^(utm_[a-z]+|fbclid|gclid|ref)(=|$)"


def canonical_url(url: str | Column) -> Column:
    """The URL without scheme, ``www.``, default port, fragment, tracking parameters and
    trailing slash; host in lower case, parameters in order."""
    url = F.regexp_replace(F.trim(F.col(url) if isinstance(url, str) else url), "#.*$", "")
    rest = F.regexp_replace(url, r"^(?i:https?)://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit the response it stands for.

    ``records`` has ``record_id``, ``url``, ``captured_at`` (timestamp), ``kind``
    (``response`` or ``revisit``), ``status``, ``headers`` (map with lower-case names) and
    ``body``.  Returns one row per revisit: ``record_id``, ``canonical_url``,
    ``response_id``, ``state``, the merged ``headers`` and the ``body``.

    ``state`` is ``resolved``; ``changed`` when an ETag or Last-Modified that both records
    name differs; or ``missing`` when no full response (status 200) is strictly earlier.
    Only a resolved revisit gets a body.  Among responses of one instant the greatest
    ``record_id`` counts.  Revisits without a URL or time are missing; null headers count
    as none; repeated rows are resolved each; other columns are ignored.
    """
    keyed = records.select("record_id", "kind", "status", "headers", canonical_url("url").alias("canonical_url"),
                           F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"),
                           F.to_date("captured_at").alias("day"))
    full = F.when((F.col("kind") == "response") & (F.col("status") == 200), F.struct(
        "at", "record_id", F.coalesce("headers", F.create_map().cast("map<string,string>"))["etag"].alias("etag"),
        F.col("headers")["last-modified"].alias("modified")))
    marked = keyed.withColumn("full", full)

    place = ["canonical_url", "day"]
    earlier_days = Window.partitionBy("canonical_url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (marked.groupBy(place).agg(F.max("full").alias("last"))
               .select(*place, F.max("last").over(earlier_days).alias("carried")))
    same_day = Window.partitionBy(place).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    revisits = (marked.withColumn("today", F.max("full").over(same_day)).where("kind = 'revisit'")
                .join(carried, place, "left")
                .withColumn("match", F.when(F.col("at").isNotNull(), F.coalesce("today", "carried"))))
    differs = lambda a, b: F.coalesce(a != b, F.lit(False))
    state = (F.when(F.col("match").isNull(), "missing")
             .when(differs(F.col("headers")["etag"], F.col("match")["etag"])
                   | differs(F.col("headers")["last-modified"], F.col("match")["modified"]), "changed")
             .otherwise("resolved"))
    decided = revisits.select("record_id", "canonical_url", F.col("match")["record_id"].alias("response_id"),
                              state.alias("state"), F.col("headers").alias("own"))

    bodies = (records.where("kind = 'response' and status = 200")
              # A response that was stored twice counts once.
              .dropDuplicates(["record_id"]).select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), "body")
              .withColumn("resolved_by", F.lit("resolved")))
    nothing = F.create_map().cast("map<string,string>")
    fresh = F.map_filter(F.coalesce("own", nothing), lambda k, v: k.isin(PERMITTED))
    kept = F.map_filter(F.coalesce("stored", nothing), lambda k, v: ~F.map_contains_key(fresh, k))
    return (decided.join(bodies, (decided.response_id == bodies.response_id)
                         & (decided.state == bodies.resolved_by), "left")
            .select("record_id", "canonical_url", decided.response_id, "state",
                    F.when(F.col("state") == "resolved", F.map_concat(kept, fresh)).otherwise(F.col("own")).alias("headers"),
                    "body"))
