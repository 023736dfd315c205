"""Tokenized documents packed into as few fixed-length sequences as possible.

Only the lengths matter to the packing, and there are at most as many lengths
as a sequence has tokens.  So the driver receives how many pieces there are of
each length, finds fillings for whole groups of equal sequences, and the
executors then place every piece by its rank among those of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.storage import written
from eddy.llm.token_ids import WordwiseEncoder

SEARCH_STEPS = 20_000
#: Some fillings hold hundreds of pieces and take as much longer to find.
PIECES_A_STEP = 20
#: Sequences that are refilled together, at first and at most.
REFILLED = (64, 4096)


def _fits(counts: np.ndarray, lengths: list[int]) -> int:
    """How many sequences can be filled with ``lengths`` before one runs out."""
    need = np.bincount(lengths, minlength=len(counts))
    used = np.flatnonzero(need)
    return int((counts[used] // need[used]).min())


def _dominated(own: list[int], free: int, room: int) -> bool:
    """Whether some of ``own`` but its first could make way for one longer, or as long, free piece, or none need to.

    Bit y of ``free`` says that a piece of length y is left out.
    """
    ones, several = 1, 0  # bit s: pieces of total length s; none or one piece, or more than one
    for x in own[1:]:
        several |= (several | ones & ~1) << x
        ones |= 1 << x
    if several & free:
        return True
    gained, reach = (ones | several) << 1, 1  # lengths over those totals by 1 to ``reach``
    while reach < room:
        step = min(reach, room - reach)
        gained |= gained << step
        reach += step
    return room > 0 and bool(gained & free)


def fillings(counts: np.ndarray, longest: int, capacity: int) -> Iterator[list[int] | None]:
    """Every undominated way to fill a sequence around ``longest``, longer pieces first.

    A filling is dominated when a piece that it leaves out fits in, or can take
    the place of one shorter piece or of several that are no longer together:
    what is left is then never harder to pack.  None stands for a dominated
    filling, so that a caller can count how many were looked at.
    """
    present = counts[:capacity - longest + 1] > 0
    lengths = np.flatnonzero(present).tolist()
    every = int.from_bytes(np.packbits(present, bitorder="little").tobytes(), "little")

    def grow(own: list[int], same: int, most: int, room: int) -> Iterator[list[int] | None]:
        """``same``: how many of ``own``, which only gets shorter, are as long as its last."""
        for k in range(bisect_right(lengths, min(most, room)) - 1, -1, -1):
            length = lengths[k]
            used = same if length == own[-1] else 0
            if used < counts[length]:
                yield from grow([*own, length], used + 1, length, room - length)
        free = every
        for x in {*own}:
            if own.count(x) >= counts[x]:
                free &= ~(1 << x)
        if not free & ((2 << room) - 1):  # nothing more fits
            yield None if _dominated(own, free, room) else own

    yield from grow([longest], 1, longest, capacity - longest)


def _choices(counts: np.ndarray, longest: int, capacity: int) -> Iterator[tuple[list[int], int] | None]:
    """Fillings, each for as many sequences as the pieces allow and for one alone."""
    for own in fillings(counts, longest, capacity):
        if own is None:
            yield None
            continue
        most = _fits(counts, own)
        yield own, most
        if most > 1:
            yield own, 1


def least_sequences(counts: np.ndarray, capacity: int) -> int:
    """No packing needs fewer sequences: pieces over half a sequence never share one, and the
    room beside them is only of use to pieces that fit there."""
    lengths = np.arange(capacity + 1)
    upto_n, upto_size = np.cumsum(counts), np.cumsum(counts * lengths)
    half = capacity // 2
    k = np.arange(half + 1)  # pieces shorter than k are left out
    alone = upto_n[capacity] - upto_n[capacity - k]
    beside = upto_n[capacity - k] - upto_n[half]
    room = beside * capacity - (upto_size[capacity - k] - upto_size[half])
    small = upto_size[half] - np.where(k > 0, upto_size[np.maximum(k - 1, 0)], 0)
    return int((alone + beside + np.maximum(0, -((room - small) // capacity))).max())


def best_fit_decreasing(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Fillings and how many sequences get each, when every piece, longest first, goes where least room is left.

    The sequence that gets a piece then has least room itself, so it takes all
    pieces of that length that fit, and equal sequences are filled together.
    """
    groups: list[tuple[int, int, tuple[tuple[int, int], ...]]] = []  # room, sequences, and length and number of the pieces in each
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        filled = []
        while left:
            k = bisect_left(groups, (length,))
            room, times, own = groups.pop(k) if k < len(groups) else (capacity, left, ())
            each = min(room // length, left)
            used = min(times, left // each)
            if own and used < times:
                insort(groups, (room, times - used, own))
            filled.append((room - each * length, used, (*own, (length, each))))
            left -= used * each
        for group in filled:
            insort(groups, group)
    return [([length for length, n in own for _ in range(n)], times) for _, times, own in groups]


def tightest_fillings(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Fillings and how many sequences get each, when every sequence is filled around the longest piece left with least waste.

    Of equally tight fillings, the one with the longest pieces is taken, so that short ones are left for the last gaps.
    """
    left = counts.tolist()
    lengths = np.flatnonzero(counts).tolist()
    within = (1 << capacity + 1) - 1

    def extended(total: int, length: int, copies: int) -> int:
        """``total`` with up to ``copies`` pieces of ``length`` added to each of its sums."""
        copies, several = min(copies, capacity // length), 1
        while copies:
            several = min(several, copies)
            total |= total << several * length & within
            copies -= several
            several *= 2
        return total

    sums = [1]  # sums[k]: bit s says that pieces of the k shortest lengths can have total length s
    found = []
    while lengths:
        for length in lengths[len(sums) - 1:-1]:
            sums.append(extended(sums[-1], length, left[length]))
        longest = lengths[-1]
        left[longest] -= 1
        room = (extended(sums[-1], longest, left[longest]) & (1 << capacity - longest + 1) - 1).bit_length() - 1
        own, lowest = [longest], len(lengths) - 1
        for k in range(min(bisect_right(lengths, room), len(lengths)) - 1, -1, -1):
            if not room:
                break
            length = lengths[k]
            n = min(left[length], room // length)
            while n and not sums[k] >> room - n * length & 1:
                n -= 1
            if n:
                own += [length] * n
                room -= n * length
                lowest = k
        left[longest] += 1
        used = {length: own.count(length) for length in {*own}}
        times = min(left[length] // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= n * times
        found.append((own, times))
        del sums[lowest + 1:]
        lengths = lengths[:lowest] + [length for length in lengths[lowest:] if left[length]]
    return found


def refilled(found: list[tuple[list[int], int]], least: int, capacity: int) -> list[tuple[list[int], int]]:
    """``found`` with sequences saved by filling those with most waste anew, together with ones of many pieces.

    If that doesn't lead to ``least`` sequences, all are filled anew, and the better way is kept.
    """
    n = sum(times for _, times in found)
    size, most = REFILLED
    while n > least and size <= most:
        waste = sorted(found, key=lambda f: (sum(f[0]), -len(f[0])))
        pieces = sorted(found, key=lambda f: -len(f[0]))
        taken: dict[int, int] = {}
        for order in (waste, pieces):
            room = size // 2
            for own, times in order:
                if room and id(own) not in taken:
                    taken[id(own)] = min(times, room)
                    room -= taken[id(own)]
        counts = np.zeros(capacity + 1, np.int64)
        for own, _ in found:
            np.add.at(counts, own, taken.get(id(own), 0))
        new = tightest_fillings(counts, capacity)
        saved = sum(taken.values()) - sum(times for _, times in new)
        if saved > 0:
            found = [(own, times - taken.get(id(own), 0)) for own, times in found if times > taken.get(id(own), 0)] + new
            n -= saved
        else:
            size *= 2
    if n > least:
        whole = tightest_fillings(sum((times * np.bincount(own, minlength=capacity + 1) for own, times in found), np.zeros(capacity + 1, np.int64)), capacity)
        found = min(found, whole, key=lambda f: sum(times for _, times in f))
    return found


def plan(counts: np.ndarray, capacity: int, steps: int = SEARCH_STEPS) -> list[tuple[list[int], int]]:
    """Fillings and how many sequences get each, so that all pieces are placed.

    ``counts[n]`` is the number of pieces of length ``n``.  Best-fit decreasing
    gives the first solution.  If it needs more sequences than the lower bound,
    sequences are refilled with less waste.  If that doesn't meet the bound,
    bin completion by branch and bound looks for a better plan: the longest
    remaining piece is completed by each undominated filling in turn.  A branch
    ends when its waste can't lead to fewer sequences than the best solution so
    far.  The search ends when no branch is left, so that no plan is better,
    when it meets the lower bound, or after ``steps`` fillings; one of many pieces
    counts as several.
    """
    least = least_sequences(counts, capacity)
    left = counts.astype(np.int64).copy()
    size = int((left * np.arange(len(left))).sum())
    best = refilled(best_fit_decreasing(counts, capacity), least, capacity)
    best_n = sum(times for _, times in best)
    path: list[tuple[list[int], int]] = []
    frames: list[Iterator] = []
    n, waste, taken, cost = 0, 0, 0, 1
    while best_n > least:
        lengths = np.flatnonzero(left)
        if not len(lengths) and n < best_n:
            best, best_n = list(path), n
        open_end = len(lengths) and waste <= (best_n - 1) * capacity - size
        frames.append(_choices(left, int(lengths[-1]), capacity) if open_end else iter(()))
        choice = None
        while frames and choice is None and taken < steps:
            taken += cost
            try:
                choice = next(frames[-1])
            except StopIteration:  # go back to the last choice
                frames.pop()
                if path:
                    own, times = path.pop()
                    np.add.at(left, own, times)
                    n, waste = n - times, waste - times * (capacity - sum(own))
        if choice is None:
            break
        own, times = choice
        cost = 1 + len(own) // PIECES_A_STEP
        np.add.at(left, own, -times)
        path.append(choice)
        n, waste = n + times, waste + times * (capacity - sum(own))
    return best


def seats(found: list[tuple[list[int], int]], capacity: int) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: first ranks of its runs, the sequence of each first rank, and the place inside."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    used = np.zeros(capacity + 1, np.int64)
    sequence = 0
    for own, times in found:
        offset = 0
        for length in own:
            runs.setdefault(length, []).append((int(used[length]), sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return {k: tuple(np.array(x, np.int64) for x in zip(*v, strict=True)) for k, v in runs.items()}


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The token pieces of every row of ``docs``, with each one's rank among those of its length in its task."""
    tokenizer_json = open(tokenizer, encoding="utf-8").read()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordwiseEncoder.shared(shared.value)
        seen = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            out: list[tuple] = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True):
                ids += end
                for k in range(0, len(ids), 4 * capacity):
                    own = ids[k:k + 4 * capacity]
                    n = len(own) // 4
                    out.append((doc_id, k // (4 * capacity), k // 4, n, zlib.crc32(own), task, int(seen[n])))
                    seen[n] += 1
            yield pa.record_batch(dict(zip(names, map(pa.array, zip(*out, strict=True)), strict=True)) if out else
                                  {n: pa.array([], pa.int64()) for n in names}).cast(schema)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"]
    schema = pa.schema([(n, pa.int32() if n == "piece" else pa.int64()) for n in names])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task long, rank long")


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Where the tokens of every document lie in sequences of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``; a null text has only that one.
    Longer documents are cut into pieces of ``capacity``, the last one shorter.
    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.  Repeated rows are packed each on their own.
    """
    rows = written(pieces(docs, tokenizer, capacity, end_id), "token-pieces")
    by_task = rows.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():  # one row for each length
        counts[length] = n
    places = docs.sparkSession.sparkContext.broadcast(seats(plan(counts, capacity), capacity))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (rows.join(by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), ["length", "task"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("rank")).alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[n].to_numpy() for n in ("length", "rank"))
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            order = np.argsort(length, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
                if len(own):
                    firsts, sequences, offsets = places.value[int(length[own[0]])]
                    run = np.searchsorted(firsts, rank[own], "right") - 1
                    sequence[own] = sequences[run] + rank[own] - firsts[run]
                    offset[own] = offsets[run]
            kept = {n: batch[n] for n in ("doc_id", "piece", "start", "length", "ids_crc32")}
            yield pa.record_batch(kept | {"sequence_id": pa.array(sequence), "offset": pa.array(offset)})

    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
