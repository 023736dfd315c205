"""Table functions that the user writes, called in SQL with a lateral join."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any
from urllib.parse import unquote_to_bytes

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf


def register_table_function(spark: SparkSession, name: str, rows_of: Callable[..., Iterable[tuple]], columns: str) -> None:
    """Register ``rows_of`` under ``name``: it takes the arguments of a call and gives any number of rows of ``columns``.

    ``SELECT t.id, f.* FROM t, LATERAL name(t.text) f`` then joins each row with its own.
    """
    class Rows:
        def eval(self, *arguments: Any) -> Iterator[tuple]:
            yield from rows_of(*arguments)

    spark.udtf.register(name, udtf(Rows, returnType=columns))


def _form_text(piece: str) -> str | None:
    """Text of a form-encoded ``piece``; None if its bytes aren't UTF-8."""
    try:
        return unquote_to_bytes(piece.replace("+", " ")).decode("utf-8")
    except UnicodeDecodeError:
        return None


QUERY_PARAMETER = "position int, name string, value string"


def query_parameters(url: str | None) -> Iterator[tuple[int, str | None, str | None]]:
    """Position, name and value of each parameter behind the first '?' of ``url``; empty pieces don't count."""
    pieces = [p for p in (url or "").partition("?")[2].split("&") if p]
    for position, piece in enumerate(pieces, 1):
        name, _, value = piece.partition("=")
        yield position, _form_text(name), _form_text(value)
