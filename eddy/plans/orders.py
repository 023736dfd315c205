"""Order, payment and login jobs: timeouts, reconciliation, joins and login alerts.

Jobs read ``order_events``, ``payments`` and ``login_events`` from
``data_dir`` with their fixed schemas.  Event types are matched as exact text,
so dirty spellings ('CREATE', 'Pay', 'FAIL') are other events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.time import micros
from eddy.operators import detect, joins
from eddy.operators.ordered import chunked_running, id_chunk, id_chunk_width
from eddy.sinks.tables import write_table
from eddy.sources.tables import read_table


def _orders(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def _pays(spark, data_dir) -> DataFrame:
    return _orders(spark, data_dir).where(F.col("event_type") == "pay")


# ---------------------------------------------------------------- orders

def order_timeout_pattern(spark: SparkSession, data_dir: str, within: str = "5 seconds",
                          output: str | None = None) -> DataFrame:
    """Each 'create' classified 'paid' (next event is a 'pay' within the bound) or 'timeout'.

    With ``output``, paid and timed-out orders are written as the two
    ``status`` parts of one table.
    """
    r = detect.next_event_outcome(_orders(spark, data_dir), "order_id", "ts", "seq",
                                  F.col("event_type") == "create", F.col("event_type") == "pay", within, chunk=None)
    out = r.select("order_id", F.col("start_seq").alias("create_seq"), "status",
                   F.col("start_ts").alias("create_ts"), F.col("done_ts").alias("pay_ts"), "event_ts")
    if output:
        write_table(out, output, partition_by=["status"])
    return out


def order_timeout(spark: SparkSession, data_dir: str, delay: str = "5 seconds") -> DataFrame:
    """Orders still only created at a check ``delay`` after one of their events."""
    r = detect.settled_checks(_orders(spark, data_dir), "order_id", "ts", "seq",
                              F.col("event_type") == "create", delay, chunk=None)
    return r.select("order_id", F.col("check_ts").alias("timeout_ts"))


def reconcile(pays: DataFrame, receipts: DataFrame, within: str = "5 seconds") -> DataFrame:
    """Pair pay events and receipts one to one per order; report the unpaired ones.

    Output: order_id, status ('matched', 'unmatched_order', 'unmatched_payment'),
    order_seq, payment_seq, order_ts, payment_ts, provider.
    """
    left = pays.select("order_id", "ts", "seq", F.struct(
        F.col("seq").alias("order_seq"), F.lit(None).cast("long").alias("payment_seq"),
        F.col("ts").alias("order_ts"), F.lit(None).cast("timestamp").alias("payment_ts"),
        F.lit(None).cast("string").alias("provider")).alias("p"))
    right = receipts.select("order_id", "ts", "seq", F.struct(
        F.lit(None).cast("long").alias("order_seq"), F.col("seq").alias("payment_seq"),
        F.lit(None).cast("timestamp").alias("order_ts"), F.col("ts").alias("payment_ts"),
        F.col("provider").alias("provider")).alias("p"))
    paired = detect.pair_one_to_one(left, right, "order_id", within, chunk=None)
    status = (F.when(F.col("status") == "unmatched_left", "unmatched_order")
               .when(F.col("status") == "unmatched_right", "unmatched_payment").otherwise(F.col("status")))
    return paired.select("order_id", status.alias("status"), "p.*")


def reconcile_payments(spark: SparkSession, data_dir: str, within: str = "5 seconds",
                       output: str | None = None) -> DataFrame:
    """Order-side pay events and provider receipts paired one to one within ``within``.

    With ``output``, matched and the two kinds of unmatched rows are written
    as the ``status`` parts of one table.
    """
    out = reconcile(_pays(spark, data_dir), read_table(spark, data_dir, "payments"), within)
    if output:
        write_table(out, output, partition_by=["status"])
    return out


def payment_interval_join(spark: SparkSession, data_dir: str, lower: str = "-5 seconds",
                          upper: str = "5 seconds") -> DataFrame:
    """Pay events joined to receipts of the same order within [ts + lower, ts + upper]."""
    left = _pays(spark, data_dir).select("order_id", F.col("seq").alias("order_seq"), F.col("ts").alias("order_ts"))
    right = read_table(spark, data_dir, "payments").select(
        "order_id", F.col("seq").alias("payment_seq"), F.col("ts").alias("payment_ts"), "provider")
    j = joins.interval_join(left, right, "order_id", lower, upper, lts="order_ts", rts="payment_ts")
    return j.select("order_id", "order_seq", "payment_seq", "order_ts", "payment_ts", "provider")


def payment_window_join(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Pay events and receipts of the same order in the same tumbling window."""
    left = _pays(spark, data_dir).select("order_id", F.col("seq").alias("order_seq"), F.col("ts").alias("order_ts"))
    right = read_table(spark, data_dir, "payments").select(
        "order_id", F.col("seq").alias("payment_seq"), F.col("ts").alias("payment_ts"))
    j = joins.window_join(left, right, "order_id", size, lts="order_ts", rts="payment_ts")
    return j.select("order_id", "window_end", "order_seq", "payment_seq", "order_ts", "payment_ts")


def feed_progress(spark: SparkSession, data_dir: str, rows_per_chunk: int = 200_000) -> DataFrame:
    """Each record of the merged order and payment feeds with the joint event-time progress.

    The feeds merge in (seq, orders first) order; a feed's progress is the
    greatest ts it has shown so far, and the joint progress is the lower of the
    two, null until both have shown a record.  The running maxima are chunked
    scans over seq ranges.
    """
    o = _orders(spark, data_dir).select(F.lit("orders").alias("side"), F.lit(0).alias("_r"), "seq", "ts")
    p = read_table(spark, data_dir, "payments").select(F.lit("payments").alias("side"), F.lit(1).alias("_r"),
                                                       "seq", "ts")
    merged = o.unionByName(p)
    width = id_chunk_width(merged, "seq", rows_per_chunk)
    s = chunked_running(merged, [], [F.col("seq"), F.col("_r")], id_chunk(F.col("seq"), width), aggs={
        "_po": (F.when(F.col("_r") == 0, micros("ts")), "max"),
        "_pp": (F.when(F.col("_r") == 1, micros("ts")), "max")})
    joint = F.when(F.col("_po").isNotNull() & F.col("_pp").isNotNull(),
                   F.timestamp_micros(F.least("_po", "_pp")))
    return s.select("side", "seq", "ts", joint.alias("joint_watermark"))


# ---------------------------------------------------------------- logins

def _logins(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "login_events")


def login_fail_pattern(spark: SparkSession, data_dir: str, within: str = "10 seconds", n: int = 3) -> DataFrame:
    """Three directly consecutive 'fail' events of a user spanning less than ``within``."""
    m = detect.consecutive(_logins(spark, data_dir), "user_id", "ts", "seq", F.col("event_type") == "fail",
                           n, within, carry=["ts", "ip"])
    return m.select("user_id", "first_seq", *[f"ts{i}" for i in range(1, n + 1)],
                    *[f"ip{i}" for i in range(1, n + 1)])


def guessed_login_pattern(spark: SparkSession, data_dir: str, steps: tuple[str, ...] = ("fail", "fail", "success"),
                          within: str = "10 seconds") -> DataFrame:
    """Logins that may have been guessed: two failures and then a success, and attempts that ran out of time."""
    m = detect.match_steps(_logins(spark, data_dir), "user_id", "ts", "seq", [F.col("event_type") == s for s in steps],
                           within, carry=["ts", "ip"])
    numbers = range(1, len(steps) + 1)
    last_ip = F.get(F.array(*[f"ip{i}" for i in numbers]), F.col("steps_done") - 1)
    return m.select("user_id", "first_seq", "status", "steps_done", *[f"ts{i}" for i in numbers], last_ip.alias("last_ip"))


def login_fail_alert(spark: SparkSession, data_dir: str, wait: str = "5 seconds",
                     min_failures: int = 2) -> DataFrame:
    """Failures within ``wait`` of a segment's first failure, with no success by then, reaching the minimum."""
    e = _logins(spark, data_dir)
    return detect.burst_after_first(e, "user_id", "ts", "seq", F.col("event_type") == "fail",
                                    F.col("event_type") == "success", wait, min_failures)


def login_ip_history(spark: SparkSession, data_dir: str, chunk_hours: int = 6) -> DataFrame:
    """Per user, the IP addresses of all login attempts concatenated in (ts, seq) order.

    Lists are first built per (user, time chunk), combined map-side, then the
    few chunk lists of a user are joined in chunk order.
    """
    e = _logins(spark, data_dir).where(F.col("ip").isNotNull())
    chunk = F.floor(micros("ts") / (chunk_hours * 3_600_000_000)).cast("long")
    parts = e.groupBy("user_id", chunk.alias("_c")).agg(
        F.sort_array(F.collect_list(F.struct("ts", "seq", "ip"))).alias("_l"))
    whole = parts.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("_c", "_l"))).alias("_ls"))
    return whole.select("user_id", F.flatten(F.transform("_ls", lambda c: F.transform(c["_l"], lambda x: x["ip"])))
                        .alias("ips"))


# Independent statements of the results above in DuckDB's dialect, over views
# named like the raw tables; the test suite checks the jobs against them.
ORDER_TIMEOUT_PATTERN_DUCKDB = """
WITH n AS (SELECT order_id, seq, event_type, ts,
                  lead(ts) OVER w AS nts, lead(event_type) OVER w AS ntype
           FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq))
SELECT order_id, seq AS create_seq,
       CASE WHEN nts IS NULL OR nts - ts >= INTERVAL 5 SECOND THEN 'timeout' ELSE 'paid' END AS status,
       ts AS create_ts,
       CASE WHEN nts IS NULL OR nts - ts >= INTERVAL 5 SECOND THEN NULL ELSE nts END AS pay_ts,
       CASE WHEN nts IS NULL OR nts - ts >= INTERVAL 5 SECOND THEN ts + INTERVAL 5 SECOND ELSE nts END AS event_ts
FROM n WHERE event_type = 'create' AND (nts IS NULL OR nts - ts >= INTERVAL 5 SECOND OR ntype = 'pay')
"""

ORDER_TIMEOUT_DUCKDB = """
WITH c AS (SELECT DISTINCT order_id, ts + INTERVAL 5 SECOND AS t FROM order_events),
cp AS (SELECT order_id, t, lag(t) OVER (PARTITION BY order_id ORDER BY t) AS pt FROM c),
s AS (SELECT cp.order_id, cp.t, count(e.ts) AS n, count(e.ts) FILTER (WHERE e.event_type <> 'create') AS x
      FROM cp LEFT JOIN order_events e
        ON e.order_id = cp.order_id AND e.ts <= cp.t AND (cp.pt IS NULL OR e.ts > cp.pt)
      GROUP BY cp.order_id, cp.t)
SELECT order_id, t AS timeout_ts FROM s WHERE n >= 1 AND x = 0
"""

RECONCILE_DUCKDB = """
WITH m AS (
  SELECT order_id, ts, 0 AS side, seq, seq AS order_seq, NULL::BIGINT AS payment_seq, ts AS order_ts,
         NULL::TIMESTAMPTZ AS payment_ts, NULL::VARCHAR AS provider
  FROM order_events WHERE event_type = 'pay'
  UNION ALL
  SELECT order_id, ts, 1, seq, NULL, seq, NULL, ts, provider FROM payments),
p AS (SELECT *, lag(side) OVER w AS pside, lag(ts) OVER w AS pts FROM m
      WINDOW w AS (PARTITION BY order_id ORDER BY ts, side, seq)),
c AS (SELECT *, sum(CASE WHEN pside IS NULL OR pside = side OR ts - pts > INTERVAL 5 SECOND THEN 1 ELSE 0 END)
                OVER (PARTITION BY order_id ORDER BY ts, side, seq ROWS UNBOUNDED PRECEDING) AS chain FROM p),
k AS (SELECT *, row_number() OVER (PARTITION BY order_id, chain ORDER BY ts, side, seq) AS pos FROM c),
pr AS (SELECT *, (pos + 1) // 2 AS pair, count(*) OVER (PARTITION BY order_id, chain, (pos + 1) // 2) AS size FROM k)
SELECT order_id,
       CASE WHEN max(size) = 2 THEN 'matched' WHEN max(side) = 0 THEN 'unmatched_order' ELSE 'unmatched_payment' END AS status,
       max(order_seq) AS order_seq, max(payment_seq) AS payment_seq, max(order_ts) AS order_ts,
       max(payment_ts) AS payment_ts, max(provider) AS provider
FROM pr GROUP BY order_id, chain, pair
"""

PAYMENT_INTERVAL_JOIN_DUCKDB = """
SELECT o.order_id, o.seq AS order_seq, p.seq AS payment_seq, o.ts AS order_ts, p.ts AS payment_ts, p.provider
FROM order_events o JOIN payments p ON o.order_id = p.order_id
 AND p.ts BETWEEN o.ts - INTERVAL 5 SECOND AND o.ts + INTERVAL 5 SECOND
WHERE o.event_type = 'pay'
"""

PAYMENT_WINDOW_JOIN_DUCKDB = """
SELECT o.order_id, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(o.ts) // 5000000 + 1) * 5000000) AS window_end,
       o.seq AS order_seq, p.seq AS payment_seq, o.ts AS order_ts, p.ts AS payment_ts
FROM order_events o JOIN payments p ON o.order_id = p.order_id
 AND epoch_us(o.ts) // 5000000 = epoch_us(p.ts) // 5000000
WHERE o.event_type = 'pay'
"""

FEED_PROGRESS_DUCKDB = """
WITH m AS (SELECT 'orders' AS side, 0 AS r, seq, ts FROM order_events
           UNION ALL SELECT 'payments', 1, seq, ts FROM payments),
s AS (SELECT *, max(CASE WHEN r = 0 THEN ts END) OVER w AS po, max(CASE WHEN r = 1 THEN ts END) OVER w AS pp
      FROM m WINDOW w AS (ORDER BY seq, r ROWS UNBOUNDED PRECEDING))
SELECT side, seq, ts, CASE WHEN po IS NOT NULL AND pp IS NOT NULL THEN least(po, pp) END AS joint_watermark FROM s
"""

LOGIN_FAIL_PATTERN_DUCKDB = """
WITH n AS (SELECT user_id, seq, event_type AS t1, ts AS ts1, ip AS ip1,
                  lead(event_type, 1) OVER w AS t2, lead(ts, 1) OVER w AS ts2, lead(ip, 1) OVER w AS ip2,
                  lead(event_type, 2) OVER w AS t3, lead(ts, 2) OVER w AS ts3, lead(ip, 2) OVER w AS ip3
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, seq AS first_seq, ts1, ts2, ts3, ip1, ip2, ip3 FROM n
WHERE t1 = 'fail' AND t2 = 'fail' AND t3 = 'fail' AND ts3 - ts1 < INTERVAL 10 SECOND
"""

LOGIN_FAIL_ALERT_DUCKDB = """
WITH e AS (SELECT * FROM login_events WHERE event_type IN ('fail', 'success')),
s AS (SELECT *, coalesce(sum(CASE WHEN event_type = 'success' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
      FROM e),
g AS (SELECT user_id, seg, min(ts) FILTER (WHERE event_type = 'fail') + INTERVAL 5 SECOND AS deadline,
             min(ts) FILTER (WHERE event_type = 'success') AS succ FROM s GROUP BY user_id, seg)
SELECT g.user_id, g.deadline AS alert_ts, count(*) AS failures
FROM g JOIN s ON s.user_id = g.user_id AND s.seg = g.seg AND s.event_type = 'fail' AND s.ts <= g.deadline
WHERE g.deadline IS NOT NULL AND (g.succ IS NULL OR g.succ > g.deadline)
GROUP BY g.user_id, g.deadline HAVING count(*) >= 2
"""

LOGIN_IP_HISTORY_DUCKDB = """
SELECT user_id, list(ip ORDER BY ts, seq) AS ips FROM login_events WHERE ip IS NOT NULL GROUP BY user_id
"""

GUESSED_LOGIN_DUCKDB = """
WITH e AS (SELECT *, lead(event_type) OVER w AS type2, lead(event_type, 2) OVER w AS type3, lead(ts) OVER w AS t2,
                  lead(ts, 2) OVER w AS t3, lead(ip) OVER w AS ip2, lead(ip, 2) OVER w AS ip3
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
s AS (SELECT *, CASE WHEN t2 IS NULL OR t2 - ts >= INTERVAL 10 SECOND THEN 1
                     WHEN type2 <> 'fail' THEN NULL
                     WHEN t3 IS NULL OR t3 - ts >= INTERVAL 10 SECOND THEN 2
                     WHEN type3 = 'success' THEN 3 END AS done
      FROM e WHERE event_type = 'fail')
SELECT user_id, seq AS first_seq, CASE WHEN done = 3 THEN 'matched' ELSE 'timeout' END AS status, done AS steps_done,
       ts AS ts1, CASE WHEN done >= 2 THEN t2 END AS ts2, CASE WHEN done = 3 THEN t3 END AS ts3,
       CASE done WHEN 1 THEN ip WHEN 2 THEN ip2 ELSE ip3 END AS last_ip
FROM s WHERE done IS NOT NULL
"""
