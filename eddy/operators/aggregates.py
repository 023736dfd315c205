"""Aggregates that the user writes, computed in parts.

An aggregate is four functions: an empty state, adding a value to a state,
merging two states, and the result of a state.  Tasks fill states where the
rows are read, so only one small state per key and task is shuffled, however
many rows a key has.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEYS_HELD = 100_000


@dataclass(frozen=True)
class UserAggregate:
    """``create()``, ``add(state, value)`` and ``merge(state, state)`` return a state; ``result(state)`` a ``result_type``.

    Null values are never added.  ``merge`` must not depend on the order of its states.
    """

    create: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]
    result_type: str


MEAN = UserAggregate(
    create=lambda: (0.0, 0),
    add=lambda state, value: (state[0] + value, state[1] + 1),
    merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
    result=lambda state: state[0] / state[1] if state[1] else None,
    result_type="double")


def partial_states(rows: DataFrame, keys: list[str], value: str, aggregate: UserAggregate) -> DataFrame:
    """``keys`` and ``state``: what each task's rows of a key add up to.

    A key whose values are all null has an empty state.  A task that holds many
    keys hands its states on early, so a key may have several from one task.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, Any] = {}

        def filled() -> pa.RecordBatch:
            columns = [pa.array([k[i] for k in states], types[i]) for i in range(len(keys))]
            return pa.record_batch([*columns, pa.array([pickle.dumps(s) for s in states.values()], pa.binary())], names=[*keys, "state"])

        for batch in batches:
            types = [batch.schema.field(k).type for k in keys]
            of_row = zip(*[batch[k].to_pylist() for k in keys], strict=True) if keys else [()] * len(batch)
            for key, x in zip(of_row, batch[value].to_pylist(), strict=True):
                state = states[key] if key in states else aggregate.create()
                states[key] = state if x is None else aggregate.add(state, x)
            if len(states) > KEYS_HELD:
                yield filled()
                states.clear()
        if states:
            yield filled()

    own = rows.select(*keys, value)
    return own.mapInArrow(fill, T.StructType([own.schema[k] for k in keys]).add("state", "binary"))


def register_aggregate(spark: SparkSession, name: str, aggregate: UserAggregate) -> None:
    """Make ``aggregate`` callable in SQL.

    ``name(value)`` gives the result of a group's values, all of which one task
    reads; ``name_merged(state)`` that of states from :func:`partial_states`,
    which suits groups of any size.
    """
    def of_values(values: pd.Series) -> Any:
        return aggregate.result(reduce(aggregate.add, values.dropna().tolist(), aggregate.create()))

    def of_states(states: pd.Series) -> Any:
        return aggregate.result(reduce(aggregate.merge, map(pickle.loads, states), aggregate.create()))

    for suffix, function in (("", of_values), ("_merged", of_states)):
        spark.udf.register(name + suffix, F.pandas_udf(function, aggregate.result_type))
