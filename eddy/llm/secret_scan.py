"""Credentials in text, told apart from copied examples by who else has them.

Every candidate is hashed, and the hash is counted over the whole corpus: in
how many repositories, and of how many owners, does the value occur?  Values
in many repositories of many owners are examples out of manuals; any other
looks like a live credential.  A text that was copied as a whole says nothing
about its values, so equal texts count as one, in one repository.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.storage import written

KINDS = ("assign", "access", "hex", "live")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATES = "array<struct<kind:int,start:long,end:long,value_start:long,value:binary>>"


def candidates(text: str) -> list[tuple[int, int, int, int, bytes]]:
    """Kind, start, end, start of the value and its hash for each candidate, in code points."""
    found = [(0, m.start(), m.end(), m.start(2), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(kind, m.start(), m.end(), m.start(), m[0]) for kind, p in ((1, ACCESS), (2, HEX)) for m in p.finditer(text)]
    found.sort(key=lambda x: (x[1], x[0]))
    return [(*x[:4], hashlib.blake2b(x[4].encode(), digest_size=16).digest()) for x in found]


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"))))
    return F.concat_ws(",", F.transform(ordered, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])))


def scan_secrets(docs: DataFrame, repository: str, owner: str, max_owners: int = 1, max_repositories: int = 1) -> DataFrame:
    """Candidates of every row of ``docs``, and which of them look live.

    ``repository`` and ``owner`` name the columns that say where a text is from.
    Returns ``doc_id``, ``base`` (spans of assignments, access keys and long
    hexadecimal strings), ``spans`` (the same, plus a ``live`` span over each
    value that is not copied), ``n_assign``, ``n_access``, ``n_hex``, ``n_live``
    and ``n_copied``.  A value is copied if it is in more than
    ``max_repositories`` repositories and has more than ``max_owners`` owners.
    Repositories of different owners are different ones; equal texts all count
    for the first owner and repository, by name, that has them.  A null text is
    empty; null repositories or owners count as one.  Repeated rows come back
    as often as they are given.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"kind": pa.int32(), "start": pa.int64(), "end": pa.int64(), "value_start": pa.int64(), "value": pa.binary()}))
        names = [f.name for f in kind.value_type]
        for batch in batches:
            texts = [x.as_py() or "" for x in batch["text"]]
            found = [[dict(zip(names, c, strict=True)) for c in candidates(x)] for x in texts]
            keys = [hashlib.blake2b(x.encode(), digest_size=16).digest() if f else None for x, f in zip(texts, found, strict=True)]
            yield pa.record_batch({n: batch[n] for n in ("place", "doc_id", "repository", "owner")}
                                  | {"text_key": pa.array(keys, pa.binary()), "found": pa.array(found, kind)})

    rows = docs.select(F.monotonically_increasing_id().alias("place"), F.col("doc_id").cast("long"), "text",
                       F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                       F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"))
    rows = written(rows.mapInArrow(scan, f"place long, doc_id long, repository string, owner string, text_key binary, found {CANDIDATES}"), "secret-candidates")
    each = rows.select("place", "repository", "owner", "text_key", F.inline("found"))
    # A value in a third of all rows is first reduced to one row for each text, then for each repository and owner.
    owners = (each.groupBy("value", "text_key").agg(F.min(F.struct("owner", "repository")).alias("first"))
              .groupBy("value", "first.owner", "first.repository").agg(F.lit(1).alias("one"))
              .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    own = owners.filter((F.col("owners") <= max_owners) | (F.col("repositories") <= max_repositories)).select("value")
    live = (each.join(own, "value")
            .groupBy("place").agg(F.collect_set(F.struct(F.lit(3).alias("kind"), F.col("value_start").alias("start"), "end")).alias("live"),
                                  F.count("*").alias("n_own")))
    joined = rows.join(live, "place", "left")
    base = F.transform("found", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    count = lambda k: F.size(F.filter("found", lambda x: x["kind"] == k)).cast("long")
    live_spans = F.coalesce("live", F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>"))
    return joined.select(
        "doc_id", _listed(base).alias("base"), _listed(F.concat(base, live_spans)).alias("spans"),
        count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.size(live_spans).cast("long").alias("n_live"),
        (F.size("found") - F.coalesce("n_own", F.lit(0))).cast("long").alias("n_copied"))
