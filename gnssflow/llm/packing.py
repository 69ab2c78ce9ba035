"""Packing of documents into training sequences of a fixed number of tokens.

Piece lengths are small integers, so the whole instance is one count per
length, however many documents there are.  Martello and Toth's dominance
criterion first fixes sets of pieces that no other choice can beat; best-fit
decreasing packs what remains.  The plan says how often each combination of
lengths occurs; the pieces themselves are matched to it in parallel by their
rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gnssflow.llm.common import read_table, stored
from gnssflow.llm.word_ids import END_ID, default_tokenizer, shared_word_ids

SEQUENCE_TOKENS = 1024
PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
                "task int, task_rank long")
PLACED_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
                 "sequence_id long, offset long")


def dominating_partners(left: np.ndarray, item: int, capacity: int) -> tuple[int, ...] | None:
    """Lengths to pack with ``item`` that dominate every other feasible choice, or None.

    ``left[n]`` counts the free pieces of length n, without ``item`` itself.  A
    choice dominates another if the other's pieces can be grouped so that each
    group fits in the room of a different piece of the first.
    """
    room = capacity - item
    sizes = np.flatnonzero(left[: room + 1])
    if not len(sizes):
        return ()
    largest = int(sizes[-1])
    smallest = np.repeat(sizes[:3], np.minimum(left[sizes[:3]], 3))[:3]
    if largest == room or len(smallest) < 2 or smallest[:2].sum() > room:
        return (largest,)
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # At most two partners fit: each length's largest companion, if any.
    free = left.copy()
    pairs = []
    for size in map(int, sizes):
        free[size] -= 1
        fitting = np.flatnonzero(free[: room - size + 1])
        free[size] += 1
        if len(fitting):
            pairs.append((size, int(fitting[-1])))
    if all(a + b <= largest for a, b in pairs):
        return (largest,)
    companion = dict(pairs).get(largest)
    if companion is not None and all(min(a, b) <= companion or a + b <= largest for a, b in pairs):
        return largest, companion
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of piece lengths with how many sequences use each.

    Covers every piece exactly once.  Work depends on the capacity, not on the
    number of pieces.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        if not 0 < length <= capacity:
            raise ValueError(f"length {length} doesn't fit a sequence of {capacity}")
        left[length] = n
    plan: list[tuple[tuple[int, ...], int]] = []
    fixed = True
    while fixed:
        fixed = False
        for item in map(int, np.flatnonzero(left)[::-1]):
            while left[item]:
                left[item] -= 1
                partners = dominating_partners(left, item, capacity)
                left[item] += 1
                if partners is None:
                    break
                chosen, need = np.unique((item, *partners), return_counts=True)
                times = int((left[chosen] // need).min())
                left[chosen] -= need * times
                plan.append(((item, *partners), times))
                fixed = True
    # Best fit, decreasing: open sequences are grouped by the room they have left.
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {capacity: []}
    for item in map(int, np.flatnonzero(left)[::-1]):
        todo = int(left[item])
        while todo:
            room = min((r for r, group in by_room.items() if r >= item and group), default=None)
            combination, bins = by_room[room].pop() if room is not None else ((), todo)
            room = capacity if room is None else room
            each = min(room // item, todo)
            used = min(bins, todo // each)
            if bins > used and combination:
                by_room[room].append((combination, bins - used))
            by_room.setdefault(room - each * item, []).append((combination + (item,) * each, used))
            todo -= each * used
    return plan + [entry for group in by_room.values() for entry in group]


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Tokenize every document, add the end id, and cut those longer than ``capacity``.

    The first piece takes the remainder, all others are full.  ``task_rank``
    numbers the pieces of one length within the task that wrote them.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = shared_word_ids(tokenizer_path), END_ID.to_bytes(4, "little")
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], words.encode_all(batch["text"])):
                ids += end
                n = len(ids) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]), task,
                                 seen[b - a]))
                    seen[b - a] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32",
                                              "task", "task_rank"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInPandas(cut, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    Returns one row per piece with its sequence and its offset there.  A null or
    empty text is a document of the end id alone; repeated rows are packed one
    by one; other columns are ignored; no documents give no rows.
    """
    pieces = stored(cut_documents(docs, tokenizer_path or default_tokenizer(), capacity), "pieces")
    counts = {r["length"]: r["n"]
              for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Where each run of ranks of one length goes: at most a few entries per length.
    runs: dict[int, list[tuple[int, int, int]]] = {length: [] for length in counts}
    taken, sequence = dict.fromkeys(counts, 0), 0
    for combination, times in plan_sequences(counts, capacity):
        offset = 0
        for length in combination:
            runs[length].append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    places = {length: np.array(found, dtype=np.int64).T for length, found in runs.items()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequences, offsets = np.empty((2, len(batch)), dtype=np.int64)
            for length, rows in batch.groupby("length").indices.items():
                rank = batch["rank"].to_numpy()[rows]
                first, base, offset = places[length]
                run = np.searchsorted(first, rank, side="right") - 1
                sequences[rows], offsets[rows] = base[run] + rank - first[run], offset[run]
            yield batch.drop(columns="rank").assign(sequence_id=sequences, offset=offsets)

    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_task.select("length", "task",
                             F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    return pieces.join(shifts, ["length", "task"]) \
        .select("doc_id", "piece", "start", "length", "ids_crc32",
                (F.col("task_rank") + F.col("shift")).alias("rank")) \
        .mapInPandas(place, PLACED_SCHEMA)


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
