"""Words of many texts at once, as numbers into one dictionary."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_table(*classes: bytes) -> np.ndarray:
    """For each byte the place of its class, from 1; 0 for bytes in none."""
    table = np.zeros(256, np.uint8)
    for k, members in enumerate(classes, 1):
        table[list(members)] = k
    return table


def joined(texts: pa.Array) -> pa.Array:
    """One string with all texts, a line feed after each."""
    lists = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts)
    return pc.binary_join_element_wise(pc.binary_join(lists, "\n"), "", "\n")


def string_bytes(text: pa.Array) -> np.ndarray:
    """The bytes of an array's strings, without copying them."""
    first, last = np.frombuffer(text.buffers()[1], np.int32)[text.offset + np.array([0, len(text)])]
    return np.frombuffer(text.buffers()[2], np.uint8)[first:last]


@dataclass
class Runs:
    """A text cut where words start and end: `ids` numbers the strings in `names`, words and gaps in turn."""

    ids: np.ndarray
    names: pa.Array
    starts: np.ndarray
    is_word: np.ndarray


def numbered(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The strings from each start to the next, as numbers into the distinct ones."""
    ends = np.append(starts, len(raw)).astype(np.int32)
    coded = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(raw)).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def runs(raw: np.ndarray, gap: np.ndarray) -> Runs:
    """raw: UTF-8 bytes; gap: whether each byte belongs between words. Gaps are as long as they can be."""
    cuts = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts = np.concatenate([np.zeros(min(1, len(raw)), np.int64), cuts])
    return Runs(*numbered(raw, starts), starts, ~gap[starts])
