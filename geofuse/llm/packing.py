"""Pack documents into training sequences with best-fit decreasing.

A document's ids are first cut into full windows and a rest. The rests go, longest first, each into
the open window with the least room that still holds it. Pieces of one length are interchangeable,
so the plan needs no more than the number of pieces of each length: at most one row per possible
length, whatever the size of the corpus. A segment tree over the remaining capacities finds the
tightest open windows. The plan then says, for the n-th piece of a length, which window it joins and
where, and every piece looks up its own place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from geofuse.llm.frames import stored
from geofuse.llm.tokens import ended_ids

PIECE_COLUMNS = "doc_id long, start long, length long, doc_tokens long, ids binary"


class OpenWindows:
    """Windows by remaining capacity, as runs (first window, number); a segment tree marks capacities in use."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.used = bytearray(2 * self.size)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int, used: bool) -> None:
        at = self.size + room
        self.used[at] = used
        while at > 1:
            at //= 2
            self.used[at] = self.used[2 * at] or self.used[2 * at + 1]

    def put(self, room: int, first: int, number: int) -> None:
        if room and number:
            self.runs[room].append((first, number))
            self._mark(room, True)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """(room, first window, number) of the windows with the least room that is at least `length`."""
        at = self.size + length
        while not self.used[at]:
            while at & 1:  # up until there is a right neighbour
                at //= 2
            if at == 0:
                return None
            at += 1
            if at & (at - 1) == 0:  # past the last leaf of its level
                return None
        while at < self.size:
            at = 2 * at if self.used[2 * at] else 2 * at + 1
        room = at - self.size
        first, number = self.runs[room].pop()
        if not self.runs[room]:
            self._mark(room, False)
        return room, first, number


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, pieces in each window, first window, offset), ascending by length and rank.

    Row by row: from the first rank on, so many pieces of that length go into each window from the
    first one on, starting at the offset.
    """
    windows, rows, made = OpenWindows(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            found = windows.take_tightest(length)
            if found is None:
                number = -(-left // (capacity // length))
                found, made = (capacity, made, number), made + number
            room, first, number = found
            each = room // length
            if full := min(number, left // each):
                rows.append((length, rank, each, first, capacity - room))
                windows.put(room - each * length, first, full)
                rank, left, first, number = rank + full * each, left - full * each, first + full, number - full
            if number and left:
                rows.append((length, rank, left, first, capacity - room))
                windows.put(room - left * length, first, 1)
                rank, left, first, number = rank + left, 0, first + 1, number - 1
            windows.put(room, first, number)
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """One row for each piece of at most `capacity` ids: doc_id, start, length, doc_tokens, ids (little-endian unsigned 32-bit).

    Every document ends with end_id, a null or empty text too, so each document has a piece.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), ended_ids(batch.column(1), tokenizer, end_id), strict=True):
                rows += ((doc_id, at, len(part := ids[at : at + capacity]), len(ids), part.tobytes()) for at in range(0, len(ids), capacity))
                if len(rows) >= 2000:
                    yield made(rows)
                    rows = []
            yield made(rows)

    def made(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())], names=["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE_COLUMNS)


def numbered(pieces: DataFrame) -> DataFrame:
    """pieces with _task, and _nth: how many pieces of the same length came before in that task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), pd.Series(dtype="int64")
        for batch in batches:
            length = batch.column("length").to_pandas()
            nth = length.groupby(length).cumcount() + length.map(seen).fillna(0).astype("int64")
            seen = seen.add(length.value_counts(), fill_value=0).astype("int64")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([task] * len(length), pa.int64()), pa.array(nth, pa.int64())], names=[*batch.schema.names, "_task", "_nth"])

    return pieces.mapInArrow(run, StructType([*pieces.schema.fields]).add("_task", LongType()).add("_nth", LongType()))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """pieces with sequence_id (from 0, without gaps) and offset, the place of each in its sequence.

    pieces: a `length` from 1 to capacity in each row, and any other columns. They are stored once in
    the shared checkpoint folder; carry what the result needs and no more.
    """
    pieces = stored(numbered(pieces.drop("sequence_id", "offset")), "pieces")
    counts = pieces.groupBy("length", "_task").count()
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    of_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    if any(not n or not 0 < n <= capacity for n in of_length):
        raise ValueError(f"a piece has to have from 1 to {capacity} ids")
    plan = best_fit_plan(of_length, capacity)
    keys = plan[:, 0] << 48 | plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = plan[np.searchsorted(keys, length.to_numpy() << 48 | rank.to_numpy(), side="right") - 1]
        window, nth = np.divmod(rank.to_numpy() - row[:, 1], row[:, 2])
        return pd.DataFrame({"sequence_id": row[:, 3] + window, "offset": row[:, 4] + nth * row[:, 0]})

    placed = pieces.join(before, ["length", "_task"]).withColumn("_at", place("length", F.col("_before") + F.col("_nth")))
    return placed.select(*[c for c in pieces.columns if c[0] != "_"], "_at.sequence_id", "_at.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """One row for each sequence, from packed pieces that carry `ids`: sequence_id, input_ids, doc_ids.

    A sequence holds no more pieces than ids, so its group is bounded by the capacity.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    joined = F.aggregate("parts", F.lit(b""), lambda whole, p: F.concat(whole, p["ids"]))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", joined.alias("input_ids"), F.col("parts.doc_id").alias("doc_ids"))
