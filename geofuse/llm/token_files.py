"""Token ids in binary files of patched frame-of-reference blocks.

A block holds 1,024 ids. Its smallest id is subtracted from all, and the differences are packed at
the width that a given share of them fits in. The few that don't fit keep their low bits there and
their high bits in a list of exceptions. Indexes of block starts and of documents lead to any
document without unpacking the rest. Ids that follow the last one of a file repeat its smallest id.

File: MAGIC, the lengths in bytes of a JSON header and of its sections, and then the sections in the
order of SECTIONS, all little-endian. Files carry no order of their own: the manifest, a Parquet table
with a row for each file, has it. A task that is repeated writes under other names, and only files of
tasks that succeeded are in the manifest.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geofuse.llm.frames import stored
from geofuse.llm.tokens import ID, ended_ids
from geofuse.session import fresh_dir

MAGIC = b"TOKPFOR1"
BLOCK, LANES = 1024, 32
#: Share of a block's ids that its width has to hold.
FITTING = 0.95
#: A file is closed once it has so many ids, so a writer holds no more than these and one document.
FILE_IDS = 4 << 20
READ_TASKS = 10_000
SECTIONS = {
    "doc_id": "<i8", "doc_known": "u1", "doc_ids": "<u8",  # documents: id, whether it has one, number of ids
    "least": "<u4", "width": "u1", "word": "<u8", "exception": "<u8",  # blocks: smallest id, width, where its words and exceptions start
    "place": "<u2", "high": "<u4",  # exceptions: place in the block, high bits
    "words": "<u4",
}


def bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _words(values: np.ndarray, width: int) -> np.ndarray:
    """Blocks of ids as words: 32 lanes side by side, each with 32 ids of `width` bits."""
    lanes = values.reshape(-1, BLOCK // LANES, LANES)
    out = np.zeros((len(lanes), width, LANES), np.uint32)
    for k in range(lanes.shape[1]):
        word, shift = divmod(k * width, 32)
        out[:, word] |= lanes[:, k] << np.uint32(shift)
        if shift + width > 32:
            out[:, word + 1] |= lanes[:, k] >> np.uint32(32 - shift)
    return out.reshape(len(lanes), -1)


def _values(words: np.ndarray, width: int) -> np.ndarray:
    lanes, mask = words.reshape(len(words), width, LANES), np.uint32((1 << width) - 1)
    out = np.empty((len(words), BLOCK // LANES, LANES), np.uint32)
    for k in range(out.shape[1]):
        word, shift = divmod(k * width, 32)
        out[:, k] = lanes[:, word] >> np.uint32(shift)
        if shift + width > 32:
            out[:, k] |= lanes[:, word + 1] << np.uint32(32 - shift)
    return (out & mask).reshape(len(words), BLOCK)


def pack_ids(ids: np.ndarray) -> dict[str, np.ndarray]:
    """The sections of blocks, exceptions and words."""
    blocks = np.concatenate([ids, np.full(-len(ids) % BLOCK, ids.min() if len(ids) else 0, ID)]).reshape(-1, BLOCK)
    least = blocks.min(axis=1, initial=2**32 - 1)
    rest = blocks - least[:, None]
    bits = bit_lengths(rest)
    width = np.partition(bits, int(FITTING * (BLOCK - 1)), axis=1)[:, int(FITTING * (BLOCK - 1))] if len(bits) else np.empty(0, int)
    block, place = np.nonzero(bits > width[:, None])
    high = rest[block, place] >> width[block].astype(np.uint32)
    low = rest & ((np.uint64(1) << width.astype(np.uint64)) - np.uint64(1)).astype(np.uint32)[:, None]
    starts = np.cumsum(width * LANES) - width * LANES
    words = np.empty(int((width * LANES).sum()), np.uint32)
    for w in np.unique(width[width > 0]):
        of_width = np.flatnonzero(width == w)
        words[(starts[of_width][:, None] + np.arange(w * LANES))] = _words(low[of_width], int(w))
    return {"least": least, "width": width, "word": starts, "exception": np.searchsorted(block, np.arange(len(blocks))), "place": place, "high": high, "words": words}


def unpack_ids(parts: dict[str, np.ndarray], first: int, number: int) -> np.ndarray:
    """`number` ids from the first-th on; only their blocks are unpacked."""
    blocks = np.arange(first // BLOCK, -(-(first + number) // BLOCK))
    width, out = parts["width"][blocks], np.zeros((len(blocks), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        of_width = np.flatnonzero(width == w)
        starts = parts["word"][blocks[of_width]].astype(np.int64)
        out[of_width] = _values(parts["words"][starts[:, None] + np.arange(int(w) * LANES)], int(w))
    if len(blocks):
        ends = np.append(parts["exception"], len(parts["place"])).astype(np.int64)
        those = slice(ends[blocks[0]], ends[blocks[-1] + 1])
        row = np.repeat(np.arange(len(blocks)), np.diff(ends[blocks[0] : blocks[-1] + 2]))
        out[row, parts["place"][those]] |= parts["high"][those] << width[row].astype(np.uint32)
    out += parts["least"][blocks][:, None]
    return out.reshape(-1)[first % BLOCK :][:number]


def file_bytes(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    parts = pack_ids(np.concatenate([np.empty(0, ID), *ids]).astype(ID))
    parts |= {"doc_id": np.array([d or 0 for d in doc_ids], np.int64), "doc_known": np.array([d is not None for d in doc_ids]), "doc_ids": np.array([len(i) for i in ids], np.uint64)}
    raw = [np.ascontiguousarray(parts[k], kind).tobytes() for k, kind in SECTIONS.items()]
    header = json.dumps({"block": BLOCK, "sections": [len(r) for r in raw]}).encode()
    return b"".join([MAGIC, len(header).to_bytes(4, "little"), header, *raw])


def file_parts(raw: bytes) -> dict[str, np.ndarray]:
    if raw[:8] != MAGIC:
        raise ValueError("not a token file")
    at = 12 + int.from_bytes(raw[8:12], "little")
    parts = {}
    for (name, kind), size in zip(SECTIONS.items(), json.loads(raw[12:at])["sections"], strict=True):
        parts[name] = np.frombuffer(raw, kind, size // np.dtype(kind).itemsize, at)
        at += size
    return parts


def shared_uri(spark: SparkSession, folder: str) -> str:
    """The folder as a URI for pyarrow; without a scheme it lies where Spark's own tables would."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    scheme, host = uri.getScheme(), uri.getAuthority() or ""
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{host}{uri.getPath()}"


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Write the ids of all documents in ascending doc_id order; returns the stored manifest.

    docs: doc_id (nulls first) and text (null: empty); documents that share an id lie in the order of
    their texts' hashes. folder: one that every executor reaches, on a file system that pyarrow knows (file,
    hdfs, s3a, gs, abfs); by default a new one under the shared checkpoint folder. Manifest: part and nth give the order of the files; path, n_docs, n_ids.
    """
    folder = shared_uri(docs.sparkSession, folder or fresh_dir(docs.sparkSession, "llm", "tokens"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        doc_ids, ids, held, nth = [], [], 0, 0

        def closed() -> pa.RecordBatch:
            path = f"{root}/{part:06d}-{nth:04d}-{uuid.uuid4().hex}.tok"
            with store.open_output_stream(path) as file:
                file.write(file_bytes(doc_ids, ids))
            return pa.RecordBatch.from_pylist([{"part": part, "nth": nth, "path": path, "n_docs": len(ids), "n_ids": held}])

        for batch in batches:
            for doc_id, own in zip(batch.column(0).to_pylist(), ended_ids(batch.column(1), tokenizer, end_id), strict=True):
                doc_ids.append(doc_id)
                ids.append(own.copy())
                held += len(ids[-1])
                if held >= FILE_IDS:
                    yield closed()
                    doc_ids, ids, held, nth = [], [], 0, nth + 1
        if ids:
            yield closed()

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    made = ordered.mapInArrow(run, "part long, nth long, path string, n_docs long, n_ids long")
    return stored(made.withColumn("folder", F.lit(folder)), "token-manifest")


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """One row for each document: doc_id, start (ids of all documents before it), ids (little-endian unsigned 32-bit)."""
    before = Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("folder", "path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with fs.FileSystem.from_uri(row["folder"])[0].open_input_stream(row["path"]) as file:
                    parts = file_parts(file.read())
                ends = np.cumsum(parts["doc_ids"].astype(np.int64))
                for at in range(0, len(ends), 500):
                    first, to = ends[at - 1] if at else 0, ends[at : at + 500]
                    ids, cuts = unpack_ids(parts, int(first), int(to[-1] - first)), np.concatenate([[0], to - first])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(parts["doc_id"][at : at + 500], mask=parts["doc_known"][at : at + 500] == 0),
                            pa.array(row["start"] + first + cuts[:-1], pa.int64()),
                            pa.array([ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
                        ],
                        names=["doc_id", "start", "ids"],
                    )

    # A file's row is a few bytes and its work is a few seconds: up to READ_TASKS files go to tasks of their own.
    spread = files.repartition(min(READ_TASKS, max(1, manifest.count())), "path")
    return spread.mapInArrow(run, "doc_id long, start long, ids binary")
