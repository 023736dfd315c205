"""User code over Arrow batches, with set-up and tear-down once per task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame


class TaskMapper(Protocol):
    def setup(self) -> None: ...

    def map(self, batch: pd.DataFrame) -> pd.DataFrame: ...

    def teardown(self) -> None: ...


def map_with_task_setup(df: DataFrame, factory: Callable[[], TaskMapper], schema: str) -> DataFrame:
    """Apply ``factory()``'s ``map`` to every Arrow batch of each task.

    ``setup`` runs before the task's first batch and ``teardown`` after its last,
    also when a batch raises, so connections or models opened per task are
    always released.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mapper = factory()
        mapper.setup()
        try:
            for b in batches:
                yield mapper.map(b)
        finally:
            mapper.teardown()

    return df.mapInPandas(run, schema=schema)
