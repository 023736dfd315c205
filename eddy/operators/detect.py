"""Sequence detectors on keyed event streams, as window-function jobs.

Each detector orders a key's events and turns the step-by-step state machine
of its streaming form into neighbour lookups and running counts, computed
with the chunked scans of :mod:`eddy.operators.ordered`: a key holding a large
share of the events is still processed in many time chunks.  ``chunk`` is
the width of these, ``auto`` to size them from the busiest key, or None where
every key has few events.

* :func:`consecutive` finds runs of n directly adjacent events passing a
  predicate within a time bound (overlapping matches all count).
* :func:`match_steps` finds sequences of different steps, and those that ran out of time.
* :func:`burst_after_first` is the deadline-based failed-login alert.
* :func:`next_event_outcome` classifies an event by the very next one.
* :func:`settled_checks` is the check-timer order-timeout report.
* :func:`pair_one_to_one` pairs two sides one to one with a waiting slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.time import duration_us, micros
from eddy.operators.ordered import chunked_running, chunked_shift, hot_key_time_width, time_chunk

DEFAULT_CHUNK = "auto"


def _width(df: DataFrame, key: str, ts: str, chunk: str) -> int:
    """Chunk width in microseconds; ``auto`` sizes it from the busiest key."""
    return hot_key_time_width(df, [key], ts) if chunk == "auto" else duration_us(chunk)


def _tchunk(ts: str, chunk: str | None, df: DataFrame, key: str) -> Column | None:
    return None if chunk is None else time_chunk(F.col(ts), _width(df, key, ts, chunk))


def consecutive(events: DataFrame, key: str, ts: str, seq: str, predicate: Column, n: int,
                within: str, carry: list[str], chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Every n directly adjacent events of a key that all pass ``predicate``, spanning < ``within``.

    All of the key's events take part in the order (others break a run).  One
    row per match: key, ``first_<seq>``, and ``<c><i>`` for each carried column
    c and step i = 1..n.

    A match ends less than ``within`` after its first event, so each time chunk
    also gets the events up to ``within`` past its end, and all matches that
    start in it are found in one window pass.
    """
    width = _width(events, key, ts, chunk)
    step = F.struct(predicate.alias("ok"), *[F.col(c).alias(c) for c in sorted({ts, seq, *carry})])
    own = time_chunk(F.col(ts), width)
    first = time_chunk(F.timestamp_micros(micros(ts) - duration_us(within)), width)
    d = events.select(key, step.alias("_s1"), own.alias("_own"), F.explode(F.sequence(first, own)).alias("_chunk"))
    w = Window.partitionBy(key, "_chunk").orderBy(f"_s1.{ts}", f"_s1.{seq}")
    d = d.select("*", *[F.lead("_s1", i - 1).over(w).alias(f"_s{i}") for i in range(2, n + 1)])
    cond = F.col("_own") == F.col("_chunk")
    for i in range(1, n + 1):
        cond = cond & F.coalesce(F.col(f"_s{i}.ok"), F.lit(False))
    cond = cond & ((micros(f"_s{n}.{ts}") - micros(f"_s1.{ts}")) < duration_us(within))
    m = d.where(cond)
    cols = [F.col(key), F.col(f"_s1.{seq}").alias(f"first_{seq}")]
    for c in carry:
        cols += [F.col(f"_s{i}.{c}").alias(f"{c}{i}") for i in range(1, n + 1)]
    return m.select(*cols)


def match_steps(events: DataFrame, key: str, ts: str, seq: str, steps: list[Column], within: str, carry: list[str],
                chunk: str | None = DEFAULT_CHUNK) -> DataFrame:
    """Attempts of a key to go through ``steps``, one directly adjacent event for each, in less than ``within``.

    Every event that passes the first step starts an attempt.  It is 'matched'
    when each following event passes its step, and a 'timeout' when one is
    missing or comes ``within`` or more after the first; another event that
    comes sooner ends it without a row.  Output: key, ``first_<seq>``,
    ``status``, ``steps_done`` and ``<c><i>`` for each carried column c and
    step i, null for steps not done.

    Each time chunk also gets the events up to ``within`` past its end, so an
    event missing there is missing or late, and one window pass finds all
    attempts.  ``chunk`` may be None if every key has few events.
    """
    n, within_us = len(steps), duration_us(within)
    passed = [F.coalesce(c, F.lit(False)).alias(f"_ok{i}") for i, c in enumerate(steps, 1)]
    event = F.struct(*passed, *[F.col(c).alias(c) for c in sorted({ts, seq, *carry})])
    if chunk is None:
        d = events.select(key, event.alias("_s1"), F.lit(0).alias("_own"), F.lit(0).alias("_chunk"))
    else:
        width = _width(events, key, ts, chunk)
        own, first = (time_chunk(F.timestamp_micros(micros(ts) - back), width) for back in (0, within_us))
        d = events.select(key, event.alias("_s1"), own.alias("_own"), F.explode(F.sequence(first, own)).alias("_chunk"))
    w = Window.partitionBy(key, "_chunk").orderBy(f"_s1.{ts}", f"_s1.{seq}")
    d = d.select("*", *[F.lead("_s1", i - 1).over(w).alias(f"_s{i}") for i in range(2, n + 1)])
    outcome = F.struct(F.lit("matched").alias("status"), F.lit(n).alias("done"))
    for i in range(n, 1, -1):
        late = F.col(f"_s{i}").isNull() | (micros(f"_s{i}.{ts}") - micros(f"_s1.{ts}") >= within_us)
        outcome = (F.when(late, F.struct(F.lit("timeout").alias("status"), F.lit(i - 1).alias("done")))
                   .when(F.col(f"_s{i}._ok{i}"), outcome))
    found = d.where((F.col("_own") == F.col("_chunk")) & F.col("_s1._ok1")).withColumn("_end", outcome).where("_end IS NOT NULL")
    return found.select(key, F.col(f"_s1.{seq}").alias(f"first_{seq}"), "_end.status", F.col("_end.done").alias("steps_done"),
                        *[F.when(F.col("_end.done") >= i, F.col(f"_s{i}.{c}")).alias(f"{c}{i}") for c in carry for i in range(1, n + 1)])


def burst_after_first(events: DataFrame, key: str, ts: str, seq: str, is_fail: Column,
                      is_success: Column, wait: str, min_failures: int,
                      chunk: str | None = DEFAULT_CHUNK) -> DataFrame:
    """Alert per segment when failures within ``wait`` of its first failure reach ``min_failures``.

    Only fail and success events take part.  A success closes the current
    segment; a segment's first failure at t sets the deadline t + wait; a
    success at or before the deadline cancels it.  One row per alert: key,
    alert_ts (the deadline), failures.
    """
    wait_us = duration_us(wait)
    d = events.where(is_fail | is_success).withColumn("_fail", is_fail) \
              .withColumn("_succ", F.when(is_success & ~is_fail, 1).otherwise(0))
    seg = chunked_running(d, [key], [F.col(ts), F.col(seq)], _tchunk(ts, chunk, d, key),
                          value=F.col("_succ"), kind="sum", out="_seg", frame="rows_exclusive") \
        .withColumn("_seg", F.coalesce("_seg", F.lit(0)))
    first = seg.groupBy(key, "_seg").agg(
        F.min(F.when(F.col("_fail"), micros(ts))).alias("_first_fail"),
        F.min(F.when(F.col("_succ") == 1, micros(ts))).alias("_success"))
    dl = first.where(F.col("_first_fail").isNotNull()) \
              .withColumn("_deadline", F.col("_first_fail") + wait_us) \
              .where(F.col("_success").isNull() | (F.col("_success") > F.col("_deadline")))
    counted = seg.where("_fail").join(dl.select(key, "_seg", "_deadline"), [key, "_seg"]) \
                 .where(micros(ts) <= F.col("_deadline")) \
                 .groupBy(key, "_deadline").agg(F.count(F.lit(1)).alias("failures"))
    return counted.where(F.col("failures") >= min_failures).select(
        key, F.timestamp_micros("_deadline").alias("alert_ts"), "failures")


def next_event_outcome(events: DataFrame, key: str, ts: str, seq: str, is_start: Column,
                       is_done: Column, within: str, chunk: str | None = DEFAULT_CHUNK) -> DataFrame:
    """Classify each start event by the key's very next event.

    'paid' when the next event passes ``is_done`` less than ``within`` later;
    'timeout' when there is no next event or it comes ``within`` or more later
    (event_ts = start + within); no row when another event comes sooner.
    Output: key, start seq, status, start ts, done ts, event_ts.
    """
    w_us = duration_us(within)
    d = events.withColumn("_done", is_done).withColumn("_start", is_start)
    n = chunked_shift(d, [key], [F.col(ts), F.col(seq)], _tchunk(ts, chunk, d, key),
                      F.struct(F.col(ts).alias("ts"), F.col("_done").alias("done")), "_next", direction="next")
    s = n.where("_start")
    gap = micros("_next.ts") - micros(ts)
    status = (F.when(F.col("_next").isNull() | (gap >= w_us), F.lit("timeout"))
               .when(F.col("_next.done"), F.lit("paid")))
    out = s.withColumn("status", status).where(F.col("status").isNotNull())
    timeout_at = F.timestamp_micros(micros(ts) + w_us)
    return out.select(key, F.col(seq).alias("start_seq"), "status", F.col(ts).alias("start_ts"),
                      F.when(F.col("status") == "paid", F.col("_next.ts")).alias("done_ts"),
                      F.when(F.col("status") == "paid", F.col("_next.ts")).otherwise(timeout_at).alias("event_ts"))


def settled_checks(events: DataFrame, key: str, ts: str, seq: str, is_open: Column, delay: str,
                   chunk: str | None = DEFAULT_CHUNK) -> DataFrame:
    """Report (key, check time) where a key is still only opened at a check.

    Every event sets a check at ts + delay (equal checks of a key are one).  At
    a check, events with ts at or before it apply first; the state is reported
    when it holds an opening event, then emptied.  An opening event is stored
    only into an empty state and any other event replaces it, so a check
    reports exactly when the events since the previous check are all openings
    (and there is at least one).  Output: key, check_ts.
    """
    d_us = duration_us(delay)
    ev = events.select(F.col(key), micros(ts).alias("_t"), F.lit(1).alias("_e"),
                       F.when(is_open, 0).otherwise(1).alias("_x"), F.lit(False).alias("_check"))
    checks = events.select(F.col(key), (micros(ts) + d_us).alias("_t")).distinct() \
                   .select(key, "_t", F.lit(0).alias("_e"), F.lit(0).alias("_x"), F.lit(True).alias("_check"))
    both = ev.unionByName(checks)
    ch = None if chunk is None else F.floor(F.col("_t") / _width(events, key, ts, chunk)).cast("long")
    run = chunked_running(both, [key], [F.col("_t")], ch, frame="range_inclusive",
                          aggs={"_ce": (F.col("_e"), "sum"), "_cx": (F.col("_x"), "sum")})
    at_checks = run.where("_check")
    prev = chunked_shift(at_checks, [key], [F.col("_t")], ch,
                         F.struct(F.col("_ce").alias("e"), F.col("_cx").alias("x")), "_p")
    since_e = F.col("_ce") - F.coalesce(F.col("_p.e"), F.lit(0))
    since_x = F.col("_cx") - F.coalesce(F.col("_p.x"), F.lit(0))
    return prev.where((since_e >= 1) & (since_x == 0)).select(key, F.timestamp_micros("_t").alias("check_ts"))


def pair_one_to_one(left: DataFrame, right: DataFrame, key: str, within: str,
                    chunk: str | None = DEFAULT_CHUNK) -> DataFrame:
    """Pair left and right rows of a key one to one with a single waiting slot.

    Both inputs have (key, ts, seq, p) with ``p`` a struct of the same type on
    both sides, its absent-side fields null.  Rows are merged by (ts, left
    first, seq).  A waiting row leaves unmatched when a row more than
    ``within`` later arrives or a same-side row displaces it; an other-side row
    within the bound matches it.  Consecutive rows that alternate sides within
    the bound form a chain; chain rows 1-2, 3-4, ... are pairs and an odd last
    row is unmatched.  Output: key, status ('matched', 'unmatched_left',
    'unmatched_right') and ``p``, the pair's fields merged.
    """
    w_us = duration_us(within)
    merged = left.select(key, "ts", "seq", F.lit(0).alias("_side"), "p") \
                 .unionByName(right.select(key, "ts", "seq", F.lit(1).alias("_side"), "p"))
    order = [F.col("ts"), F.col("_side"), F.col("seq")]
    ch = _tchunk("ts", chunk, merged, key)
    prev = chunked_shift(merged, [key], order, ch,
                         F.struct(F.col("ts").alias("ts"), F.col("_side").alias("side")), "_prev")
    start = (F.col("_prev").isNull() | (F.col("_prev.side") == F.col("_side")) |
             ((micros("ts") - micros("_prev.ts")) > w_us))
    marked = prev.withColumn("_start", start.cast("long")).withColumn("_one", F.lit(1))
    run = chunked_running(marked, [key], order, ch, aggs={
        "_idx": (F.col("_one"), "sum"),
        "_chain": (F.col("_start"), "sum")})
    run = chunked_running(run, [key], order, ch, aggs={
        "_chain_idx": (F.when(F.col("_start") == 1, F.col("_idx")), "max")})
    pos = run.withColumn("_pos", F.col("_idx") - F.col("_chain_idx") + 1)
    nxt = chunked_shift(pos, [key], order, ch,
                        F.struct(F.col("_chain").alias("chain"), F.col("p").alias("p")), "_next",
                        direction="next")
    odd = nxt.where(F.col("_pos") % 2 == 1)
    paired = F.col("_next").isNotNull() & (F.col("_next.chain") == F.col("_chain"))
    status = (F.when(paired, F.lit("matched"))
               .when(F.col("_side") == 0, F.lit("unmatched_left")).otherwise(F.lit("unmatched_right")))
    fields = left.schema["p"].dataType.fieldNames()
    merged_p = F.struct(*[F.when(paired, F.coalesce(F.col(f"p.{f}"), F.col(f"_next.p.{f}")))
                           .otherwise(F.col(f"p.{f}")).alias(f) for f in fields])
    return odd.select(key, status.alias("status"), merged_p.alias("p"))
