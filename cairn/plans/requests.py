"""Reports over the request log and the edit feed's arrival times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.text import strip_ws
from cairn.session import read_table

MICROS = 1_000_000


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trail_requests").dropDuplicates(["request_id"])


def request_name_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests and distinct users per requested name (exact text)."""
    df = _requests(spark, root).select(
        "request_id", "user_id", F.explode(F.array_distinct("names")).alias("name"))
    return df.filter(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("user_id").alias("users"))


def user_request_stats(spark: SparkSession, root: str) -> DataFrame:
    df = _requests(spark, root)
    with_origin = F.col("origin_lon").isNotNull() & F.col("origin_lat").isNotNull()
    return df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("requests"), F.avg(F.size("names")).alias("mean_names"),
        F.sum(F.when(with_origin, 1).otherwise(0)).cast("bigint").alias("with_origin"),
        F.min("submitted_ts").alias("first_ts"), F.max("submitted_ts").alias("last_ts"))


def duplicate_requests(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "trail_requests")
    whole = F.struct(*[F.col(c) for c in df.columns])
    return (df.groupBy("request_id").agg(F.count(F.lit(1)).alias("copies"),
                                         F.count_distinct(whole).alias("_v"))
            .filter(F.col("copies") > 1)
            .select("request_id", "copies", (F.col("_v") == 1).alias("identical")))


def validate_trail_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests the recommender would answer with nothing or with defaults."""
    df = _requests(spark, root)
    non_null = F.filter("names", lambda x: x.isNotNull())
    rules = F.array(
        F.when(F.size(non_null) == 0, "no_names"),
        F.when(F.col("optimal_temp").isNull(), "no_temperature"),
        F.when(F.col("origin_lon").isNull() | F.col("origin_lat").isNull(), "default_origin"),
        F.when((F.col("origin_lon") < -180) | (F.col("origin_lon") > 180)
               | (F.col("origin_lat") < -90) | (F.col("origin_lat") > 90),
               "origin_out_of_range"),
        F.when(F.exists(non_null, lambda x: strip_ws(x) != x), "padded_name"))
    return df.select("request_id", F.explode(F.filter(rules, lambda r: r.isNotNull()))
                     .alias("rule"))


def sessions(df: DataFrame, user: str = "user_id", ts: str = "submitted_ts",
             gap_seconds: int = 1800, bucket_seconds: int = 86400) -> DataFrame:
    """Assign ``session_start`` to every row: sessions split by gaps > gap.

    Rows are ordered per (user, day bucket), so a very active user is spread
    over many tasks.  Local sessions are then stitched across bucket edges
    on the small per-session summary, and rows take the stitched start.
    """
    gap = gap_seconds * MICROS
    t = F.unix_micros(F.col(ts))
    df = df.withColumn("_t", t).withColumn("_b", F.floor(F.col("_t") / (bucket_seconds * MICROS)))
    w = Window.partitionBy(user, "_b").orderBy("_t")
    prev = F.lag("_t").over(w)
    df = df.withColumn("_new", F.when(prev.isNull() | ((F.col("_t") - prev) > gap), 1)
                       .otherwise(0))
    df = df.withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding,
                                                                  Window.currentRow)))
    local = df.groupBy(user, "_b", "_local").agg(F.min("_t").alias("_s"),
                                                 F.max("_t").alias("_e"))
    lw = Window.partitionBy(user).orderBy("_b", "_local")
    prev_end = F.lag("_e").over(lw)
    local = local.withColumn("_start_new", F.when(prev_end.isNull()
                                                  | ((F.col("_s") - prev_end) > gap), 1)
                             .otherwise(0))
    local = local.withColumn("_g", F.sum("_start_new").over(
        lw.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    gw = Window.partitionBy(user, "_g")
    local = local.withColumn("_gs", F.min("_s").over(gw)).select(user, "_b", "_local", "_gs")
    out = df.join(local, [user, "_b", "_local"])
    return out.withColumn("session_start", F.timestamp_micros("_gs")).drop(
        "_t", "_b", "_new", "_local", "_gs")


def user_request_sessions(spark: SparkSession, root: str) -> DataFrame:
    df = sessions(_requests(spark, root).select("user_id", "submitted_ts", "names"))
    per = df.groupBy("user_id", "session_start").agg(
        F.max("submitted_ts").alias("session_end"), F.count(F.lit(1)).alias("requests"))
    names = (df.select("user_id", "session_start", F.explode("names").alias("name"))
             .filter(F.col("name").isNotNull())
             .groupBy("user_id", "session_start")
             .agg(F.count_distinct("name").alias("distinct_names")))
    return per.join(names, ["user_id", "session_start"], "left").select(
        "user_id", "session_start", "session_end", "requests",
        F.coalesce("distinct_names", F.lit(0)).cast("bigint").alias("distinct_names"))


def _delay_buckets(df: DataFrame, source: str, happened: str, arrived: str) -> DataFrame:
    d = F.unix_micros(F.col(arrived)) - F.unix_micros(F.col(happened))
    bucket = (F.when(d < 60 * MICROS, "under_1m").when(d < 3600 * MICROS, "1m_to_1h")
              .when(d < 86400 * MICROS, "1h_to_1d").otherwise("over_1d"))
    return df.select(bucket.alias("bucket"), d.alias("_d")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.floor(F.max("_d") / MICROS).cast("bigint").alias("max_delay_seconds")).select(
        F.lit(source).alias("source"), "bucket", "rows", "max_delay_seconds")


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """How late edits and requests arrive, by delay bucket."""
    edits = read_table(spark, root, "trail_edits").dropDuplicates(["edit_id"])
    reqs = _requests(spark, root)
    return _delay_buckets(edits, "edits", "edit_ts", "arrival_ts").unionByName(
        _delay_buckets(reqs, "requests", "submitted_ts", "received_ts"))


# Reference SQL: requests and users per requested name.
REQUEST_NAME_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM trail_requests),
n AS (SELECT DISTINCT request_id, user_id, name FROM
      (SELECT request_id, user_id, unnest(names) AS name FROM r) WHERE name IS NOT NULL)
SELECT name, count(*) AS requests, count(DISTINCT user_id) AS users FROM n GROUP BY name
"""

# Reference SQL: request volume and habits per user.
USER_REQUEST_STATS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM trail_requests)
SELECT user_id, count(*) AS requests, avg(len(names)) AS mean_names,
  sum(CASE WHEN origin_lon IS NOT NULL AND origin_lat IS NOT NULL THEN 1 ELSE 0 END)
    AS with_origin, min(submitted_ts) AS first_ts, max(submitted_ts) AS last_ts
FROM r GROUP BY user_id
"""

# Reference SQL: request ids delivered more than once.
DUPLICATE_REQUESTS_SQL = """
SELECT request_id, count(*) AS copies, count(DISTINCT t) = 1 AS identical
FROM (SELECT request_id, t FROM trail_requests t) GROUP BY request_id HAVING count(*) > 1
"""

# Reference SQL: sessions of each user split by gaps over thirty minutes.
USER_REQUEST_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM trail_requests),
g AS (SELECT *, CASE WHEN lag(submitted_ts) OVER w IS NULL
        OR submitted_ts - lag(submitted_ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nw
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY submitted_ts)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY user_id ORDER BY submitted_ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
n AS (SELECT user_id, sid, count(DISTINCT name) AS dn FROM
      (SELECT user_id, sid, unnest(names) AS name FROM s) WHERE name IS NOT NULL
      GROUP BY user_id, sid)
SELECT s.user_id, min(submitted_ts) AS session_start, max(submitted_ts) AS session_end,
  count(*) AS requests, coalesce(any_value(n.dn), 0) AS distinct_names
FROM s LEFT JOIN n USING (user_id, sid) GROUP BY s.user_id, s.sid
"""

# Reference SQL: delay buckets of edits and requests.
LATE_ARRIVAL_REPORT_SQL = """
WITH e AS (SELECT 'edits' AS source, epoch_us(arrival_ts) - epoch_us(edit_ts) AS d
           FROM (SELECT DISTINCT ON (edit_id) * FROM trail_edits)),
q AS (SELECT 'requests' AS source, epoch_us(received_ts) - epoch_us(submitted_ts) AS d
      FROM (SELECT DISTINCT ON (request_id) * FROM trail_requests)),
a AS (SELECT * FROM e UNION ALL SELECT * FROM q)
SELECT source, CASE WHEN d < 60000000 THEN 'under_1m' WHEN d < 3600000000 THEN '1m_to_1h'
  WHEN d < 86400000000 THEN '1h_to_1d' ELSE 'over_1d' END AS bucket, count(*) AS rows,
  floor(max(d) / 1000000)::BIGINT AS max_delay_seconds
FROM a GROUP BY 1, 2
"""

# Reference SQL: requests answered with nothing or with defaults.
VALIDATE_TRAIL_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) *,
  list_filter(names, lambda x: x IS NOT NULL) AS nn FROM trail_requests)
SELECT request_id, 'no_names' AS rule FROM r WHERE len(nn) = 0
UNION ALL SELECT request_id, 'no_temperature' FROM r WHERE optimal_temp IS NULL
UNION ALL SELECT request_id, 'default_origin' FROM r WHERE origin_lon IS NULL OR origin_lat IS NULL
UNION ALL SELECT request_id, 'origin_out_of_range' FROM r
  WHERE origin_lon < -180 OR origin_lon > 180 OR origin_lat < -90 OR origin_lat > 90
UNION ALL SELECT request_id, 'padded_name' FROM r
  WHERE len(list_filter(nn, lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g') <> x)) > 0
"""
