"""Polynomial string hashes computed JVM-side, as columns and as SQL functions.

Both hashes walk a string's UTF-16 code units left to right with
``h = h * base + unit`` and wrap to 32 bits, the way a JVM ``String`` hash
does.  The text is encoded as UTF-16BE and read four hex digits per unit, so
characters outside the basic plane contribute their two surrogate units.
Arithmetic stays in ``long`` modulo 2^32, which keeps ANSI mode from raising
on overflow; the signed result is recovered at the end.

The expressions are plain Spark SQL, so they can be registered as SQL
functions (``register_hash_functions``) that stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

TWO_32 = 4294967296
TWO_31 = 2147483648
# Mask of the bitmap visitor job's bit offsets: the low 29 bits (2^29 - 1).
BITMAP_OFFSET_MASK = 536870911


def unsigned_hash_sql(s: str, base: int) -> str:
    """SQL text of the 32-bit polynomial hash of expression ``s``, unsigned, as bigint."""
    step = f"pmod(h * {base} + CAST(conv(substring(hx, i * 4 + 1, 4), 16, 10) AS BIGINT), {TWO_32}L)"
    # The one-element array binds the encoded text to hx, so it is encoded once and not per character.
    return (f"transform(array(hex(encode({s}, 'UTF-16BE'))), hx -> CASE WHEN length(hx) = 0 THEN 0L "
            f"ELSE aggregate(sequence(0, length(hx) div 4 - 1), 0L, (h, i) -> {step}) END)[0]")


def signed_sql(u: str) -> str:
    return f"CAST(CASE WHEN {u} >= {TWO_31}L THEN {u} - {TWO_32}L ELSE {u} END AS INT)"


def scaled_hash_sql(s: str, factor: str) -> str:
    """SQL text: base-31 string hash times ``factor``, wrapped to a signed 32-bit int."""
    u = unsigned_hash_sql(s, 31)
    return signed_sql(f"pmod({u} * pmod(CAST({factor} AS BIGINT), {TWO_32}L), {TWO_32}L)")


def java_string_hash(s: Column | str) -> Column:
    """Base-31 string hash wrapped to a signed 32-bit int (``String.hashCode`` semantics)."""
    return F.expr(signed_sql(unsigned_hash_sql(_sql(s), 31)))


def scaled_string_hash(s: Column | str, factor: int) -> Column:
    """Base-31 string hash times ``factor``, wrapped to a signed 32-bit int."""
    return F.expr(scaled_hash_sql(_sql(s), str(int(factor))))


def bitmap_offset(s: Column | str, mask: int = BITMAP_OFFSET_MASK) -> Column:
    """Bit offset of the visitor bitmap: the base-61 hash of ``s`` AND ``mask``.

    Masking the signed 32-bit hash keeps only low bits, which equal the low bits
    of the unsigned value, so the mask applies to the unsigned form directly.
    """
    return F.expr(f"({unsigned_hash_sql(_sql(s), 61)}) & {int(mask)}")


def register_hash_functions(spark: SparkSession, scaled_name: str = "scaled_hash",
                            offset_name: str = "bitmap_offset") -> None:
    """Register ``scaled_hash(s, factor)`` and ``bitmap_offset(s)`` as temporary SQL functions."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {scaled_name}(s STRING, factor INT) RETURNS INT "
              f"RETURN {scaled_hash_sql('s', 'factor')}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {offset_name}(s STRING) RETURNS BIGINT "
              f"RETURN ({unsigned_hash_sql('s', 61)}) & {BITMAP_OFFSET_MASK}")


def _sql(s: Column | str) -> str:
    if isinstance(s, str):
        return f"`{s}`"
    raise TypeError("pass a column name; the hash is built as SQL text")
