"""Jobs that follow shop visitors over time: visits, suspicious purchases and the hourly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.time import bucket_index, duration_us, micros
from eddy.operators.ordered import chunked_running, chunked_shift, time_chunk
from eddy.plans.orders import LOGIN_FAIL_ALERT_DUCKDB, ORDER_TIMEOUT_DUCKDB, login_fail_alert, order_timeout
from eddy.plans.shop import page_views
from eddy.plans.weblog import INGEST_ACCESS_LOG_DUCKDB, ingest_access_log
from eddy.sources.tables import read_table


def sessions(clicks: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Visits of each user, cut where more than ``gap`` passes between two actions.

    Actions within one epoch-aligned slot of ``gap`` always belong to one visit,
    so rows are first reduced to one per (user, slot, item), and only slots are
    put in order: a crawler costs no more per hour than anyone else.
    """
    gap_us = duration_us(gap)
    items = (clicks.groupBy("user_id", bucket_index(micros("ts"), gap_us).alias("_slot"), "item_id").agg(
        F.min("ts").alias("_from"), F.max("ts").alias("_to"), F.count(F.lit(1)).alias("_actions"),
        F.count_if(F.col("behavior") == "pv").alias("_views"), F.count_if(F.col("behavior") == "buy").alias("_buys")))
    slots = items.groupBy("user_id", "_slot").agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"))
    month = F.floor(F.col("_slot") / 1440)
    before = chunked_shift(slots, ["user_id"], [F.col("_slot")], month, F.col("_to"), "_before")
    opens = F.col("_before").isNull() | (micros("_from") - micros("_before") > gap_us)
    visits = chunked_running(before, ["user_id"], [F.col("_slot")], month, F.when(opens, F.col("_from")), "max",
                             "visit_start")
    per_item = (items.join(visits.select("user_id", "_slot", "visit_start"), ["user_id", "_slot"])
                     .groupBy("user_id", "visit_start", "item_id").agg(
                         F.max("_to").alias("_to"), *[F.sum(c).alias(c) for c in ("_actions", "_views", "_buys")]))
    return per_item.groupBy("user_id", "visit_start").agg(
        F.max("_to").alias("visit_end"), F.sum("_actions").alias("actions"), F.sum("_views").alias("views"),
        F.count_if(F.col("_views") > 0).alias("items_viewed"), F.sum("_buys").alias("purchases"))


def visitor_sessions(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """What each visitor viewed and bought per visit, visits being parted by ``gap`` of silence."""
    return sessions(read_table(spark, data_dir, "user_behavior"), gap)


def takeover_purchases(spark: SparkSession, data_dir: str, within: str = "24 hours", chunk: str = "1 hour") -> DataFrame:
    """Purchases up to ``within`` after a burst of failed logins that a successful login followed.

    A later alert never has an earlier next login, so the latest alert whose
    login came before a purchase decides alone.  Both lookups, the first login
    after an alert and that alert for a purchase, are running values in time
    order; no purchase is paired with several alerts.
    """
    alerts = login_fail_alert(spark, data_dir)
    logins = read_table(spark, data_dir, "login_events").where(F.col("event_type") == "success")
    login = F.struct(F.col("ts").alias("ts"), "seq", "ip")
    login_type = "struct<ts:timestamp,seq:bigint,ip:string>"
    both = (alerts.select("user_id", F.col("alert_ts").alias("_at"), "failures", F.lit(None).cast(login_type).alias("_login"))
            .unionByName(logins.select("user_id", F.col("ts").alias("_at"), F.lit(None).cast("long").alias("failures"),
                                       login.alias("_login"))))
    us = duration_us(chunk)
    # Backwards in time, so that the running minimum is the next login; at one instant the login counts for the alert.
    followed = chunked_running(both, ["user_id"], [F.desc("_at"), F.col("failures").asc_nulls_first()],
                               -time_chunk(F.col("_at"), us), F.col("_login"), "min", "_next") \
        .where(F.col("failures").isNotNull() & F.col("_next").isNotNull())

    alert = F.struct(F.col("_at").alias("alert_ts"), "failures", F.col("_next.ts").alias("login_ts"),
                     F.col("_next.ip").alias("login_ip"))
    alert_type = "struct<alert_ts:timestamp,failures:bigint,login_ts:timestamp,login_ip:string>"
    buys = read_table(spark, data_dir, "user_behavior").where(F.col("behavior") == "buy")
    lines = (followed.select("user_id", F.lit(None).cast("long").alias("item_id"), F.col("_next.ts").alias("purchase_ts"),
                             F.lit(0).alias("_side"), alert.alias("_alert"))
             .unionByName(buys.select("user_id", "item_id", F.col("ts").alias("purchase_ts"), F.lit(1).alias("_side"),
                                      F.lit(None).cast(alert_type).alias("_alert"))))
    latest = chunked_running(lines, ["user_id"], [F.col("purchase_ts"), F.col("_side")],
                             time_chunk(F.col("purchase_ts"), us), F.col("_alert"), "max", "_last")
    in_time = micros("purchase_ts") - micros("_last.alert_ts") <= duration_us(within)
    return latest.where((F.col("_side") == 1) & in_time).select("user_id", "item_id", "purchase_ts", "_last.*")


COUNTS = ["page_views", "visitors", "purchases", "requests", "login_alerts", "orders_created", "order_timeouts",
          "receipts", "installs"]


def hourly_shop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per UTC hour with the counts of every shop feed and the most viewed item.

    Each feed is counted per hour by itself; only these hourly rows are put together.
    """
    hour_us = duration_us("1 hour")

    def hour(ts: str):
        return bucket_index(micros(ts), hour_us).alias("_hour")

    def hourly(rows: DataFrame, ts: str, name: str) -> DataFrame:
        return rows.groupBy(hour(ts)).agg(F.count(F.lit(1)).alias(name))

    def table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    clicks = table("user_behavior")
    views = page_views(clicks)
    per_item = views.groupBy(hour("ts"), "item_id").agg(F.count(F.lit(1)).alias("_n"))
    parts = [
        per_item.groupBy("_hour").agg(F.sum("_n").alias("page_views"),
                                      F.min(F.struct(-F.col("_n"), F.col("item_id"))).getField("item_id").alias("top_item")),
        views.groupBy(hour("ts")).agg(F.count_distinct("user_id").alias("visitors")),
        hourly(clicks.where(F.col("behavior") == "buy"), "ts", "purchases"),
        hourly(ingest_access_log(spark, data_dir), "ts", "requests"),
        hourly(login_fail_alert(spark, data_dir), "alert_ts", "login_alerts"),
        hourly(table("order_events").where(F.col("event_type") == "create"), "ts", "orders_created"),
        hourly(order_timeout(spark, data_dir), "timeout_ts", "order_timeouts"),
        hourly(table("payments"), "ts", "receipts"),
        hourly(table("marketing_events").where(F.col("behavior") == "INSTALL"), "ts", "installs"),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    report = rows.groupBy("_hour").agg(F.max("top_item").alias("top_item"),
                                       *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])
    return report.select(F.timestamp_micros((F.col("_hour") + 1) * hour_us).alias("window_end"),
                         *COUNTS[:2], "top_item", *COUNTS[2:])


# Independent statements of the results above in DuckDB's dialect, over views
# named like the raw tables; the test suite checks the jobs against them.
VISITOR_SESSIONS_DUCKDB = """
WITH g AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true)::INT AS opens
           FROM user_behavior WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
v AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM g)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS actions,
       count(*) FILTER (behavior = 'pv') AS views, count(DISTINCT item_id) FILTER (behavior = 'pv') AS items_viewed,
       count(*) FILTER (behavior = 'buy') AS purchases
FROM v GROUP BY user_id, visit
"""

_SUSPECTS_DUCKDB = """
, l AS (SELECT a.user_id, a.alert_ts, a.failures, s.ts AS login_ts, s.ip AS login_ip
      FROM alerts a JOIN login_events s ON s.user_id = a.user_id AND s.event_type = 'success' AND s.ts >= a.alert_ts
      QUALIFY row_number() OVER (PARTITION BY a.user_id, a.alert_ts ORDER BY s.ts, s.seq) = 1),
p AS (SELECT row_number() OVER () AS n, user_id, item_id, ts FROM user_behavior WHERE behavior = 'buy')
SELECT p.user_id, p.item_id, p.ts AS purchase_ts, l.alert_ts, l.failures, l.login_ts, l.login_ip
FROM p JOIN l ON l.user_id = p.user_id AND l.login_ts <= p.ts AND p.ts <= l.alert_ts + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY p.n ORDER BY l.alert_ts DESC) = 1
"""

TAKEOVER_PURCHASES_DUCKDB = f"WITH alerts AS ({LOGIN_FAIL_ALERT_DUCKDB})" + _SUSPECTS_DUCKDB

HOURLY_SHOP_REPORT_DUCKDB = f"""
WITH e AS (
  SELECT ts, 'page_views' AS what, user_id, item_id FROM user_behavior WHERE behavior = 'pv'
  UNION ALL SELECT ts, 'purchases', NULL, NULL FROM user_behavior WHERE behavior = 'buy'
  UNION ALL SELECT ts, 'requests', NULL, NULL FROM ({INGEST_ACCESS_LOG_DUCKDB})
  UNION ALL SELECT alert_ts, 'login_alerts', NULL, NULL FROM ({LOGIN_FAIL_ALERT_DUCKDB})
  UNION ALL SELECT ts, 'orders_created', NULL, NULL FROM order_events WHERE event_type = 'create'
  UNION ALL SELECT timeout_ts, 'order_timeouts', NULL, NULL FROM ({ORDER_TIMEOUT_DUCKDB})
  UNION ALL SELECT ts, 'receipts', NULL, NULL FROM payments
  UNION ALL SELECT ts, 'installs', NULL, NULL FROM marketing_events WHERE behavior = 'INSTALL'),
h AS (SELECT *, time_bucket(INTERVAL 1 HOUR, ts::TIMESTAMP) + INTERVAL 1 HOUR AS window_end FROM e),
t AS (SELECT window_end, item_id FROM h WHERE what = 'page_views' GROUP BY window_end, item_id
      QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, item_id) = 1)
SELECT window_end, count(*) FILTER (what = 'page_views') AS page_views, count(DISTINCT user_id) AS visitors,
       any_value(t.item_id) AS top_item, {", ".join(f"count(*) FILTER (what = '{c}') AS {c}" for c in COUNTS[2:])}
FROM h LEFT JOIN t USING (window_end) GROUP BY window_end
"""
