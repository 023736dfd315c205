"""The most frequent items of every sliding window of a stream.

Windows that end within one span share a state, which holds each row once and
not once for every window that it lies in.  When the watermark passes the end of
windows, one scan over these rows counts and ranks them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eddy.functions.time import bucket_index, duration_us, micros
from eddy.streaming.stateful import packed, unpacked


class WindowRanksProcessor(StatefulProcessor):
    """Per span ``number``: the ``n`` most frequent items of each window that ends in it, smaller items first among equals.

    A window has ``panes`` steps of ``slide_us``, and so has a span.  A late row
    counts in those of its windows that are still open.
    """

    def __init__(self, panes: int, slide_us: int, n: int):
        self.panes, self.slide_us, self.n = panes, slide_us, n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.rows = handle.getListState("arrived", "arrived_rows binary")
        self.reported = handle.getValueState("reported", "step long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        first = None
        for frame in rows:
            self.rows.appendValue((packed(pa.Table.from_pandas(frame[["pane", "item"]], preserve_index=False)),))
            first = min(int(frame["pane"].min()), first if first is not None else 1 << 62)
        if not self.reported.exists():
            self.reported.update((timerValues.getCurrentWatermarkInMs() * 1000 // self.slide_us,))
        self._wake(key[0], max(first, self.reported.get()[0]))
        return iter([])

    def _wake(self, span: int, step: int) -> None:
        """Set a timer for the first window of ``span`` that ends after ``step``, or for the last one."""
        end = min(max(step, span * self.panes) + 1, (span + 1) * self.panes)
        self.handle.registerTimer(-(-end * self.slide_us // 1000))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if not self.reported.exists():
            return
        begin, last = key[0] * self.panes, (key[0] + 1) * self.panes
        reported = max(begin, self.reported.get()[0])
        done = min(last, timerValues.getCurrentWatermarkInMs() * 1000 // self.slide_us)
        if done > reported:
            arrived = pa.concat_tables([unpacked(r[0]) for r in self.rows.get()])
            found = self._ranked(arrived, range(reported + 1, done + 1))
            if found:
                yield pd.DataFrame(found, columns=["end_step", "rank", "item", "n"])
        if done == last or reported >= last:
            self.rows.clear()
            self.reported.clear()
        else:
            self.reported.update((max(done, reported),))
            self._wake(key[0], max(done, reported))

    def _ranked(self, arrived: pa.Table, ends: range) -> list[tuple]:
        coded = arrived["item"].combine_chunks().dictionary_encode()
        by_item = pc.sort_indices(coded.dictionary).to_numpy()
        items = coded.dictionary.take(pa.array(by_item)).to_pylist()
        place = np.empty(len(items), np.int64)
        place[by_item] = np.arange(len(items))
        pane = arrived["pane"].to_numpy()
        order = np.argsort(pane, kind="stable")
        pane, item = pane[order], place[coded.indices.to_numpy()[order]]
        counts, found = np.zeros(len(items), np.int64), []
        old = new = int(np.searchsorted(pane, ends[0] - self.panes))
        for end in ends:
            upto, since = np.searchsorted(pane, [end, end - self.panes]).tolist()
            np.add.at(counts, item[new:upto], 1)
            np.subtract.at(counts, item[old:since], 1)
            old, new = since, upto
            if old < new:
                score = counts * len(items) - np.arange(len(items))  # no two are equal
                best = np.argpartition(-score, self.n - 1)[:self.n] if len(items) > self.n else np.arange(len(items))
                best = best[np.argsort(-score[best])]
                found += [(end, rank, items[k], int(counts[k])) for rank, k in enumerate(best.tolist(), 1) if counts[k]]
        return found


def top_per_window(rows: DataFrame, item: str, size: str, slide: str, delay: str, n: int) -> DataFrame:
    """``window_end``, ``rank``, ``item`` and ``n`` of the ``n`` most frequent items of each sliding window, once it closes.

    ``rows`` is a stream with ``ts``; ``delay`` is how far its watermark trails.  ``size`` must be a multiple of ``slide``.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    panes = size_us // slide_us
    pane = bucket_index(micros("ts"), slide_us)
    span = lambda step: F.floor(step / F.lit(panes)).cast("long")
    # A row is late once its last window has closed, so the watermark is kept on that time.
    kept = (rows.select((F.col("ts") + F.expr(f"make_dt_interval(0, 0, 0, {size_us} / 1000000)")).alias("leaves"), pane.alias("pane"), F.col(item).alias("item"))
            .withWatermark("leaves", f"{size_us + duration_us(delay)} microseconds"))
    spans = kept.select("*", F.explode(F.array_distinct(F.array(span(F.col("pane")), span(F.col("pane") + panes - 1)))).alias("number"))
    kind = rows.schema[item].dataType.simpleString()
    found = spans.groupBy("number").transformWithStateInPandas(
        WindowRanksProcessor(panes, slide_us, n), f"end_step long, rank long, item {kind}, n long", "Append", "EventTime")
    return found.select(F.timestamp_micros(F.col("end_step") * slide_us).alias("window_end"), "rank", "item", "n")
