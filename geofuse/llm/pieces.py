"""Encode and decode whole texts with a SentencePiece model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geofuse.llm.frames import add_from_text
from geofuse.llm.tokens import piece_tokenizer


def encode_and_decode(docs: DataFrame, model: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """docs with `ids` (array of int) and `decoded`, the text that those ids decode to.

    model: path of the model file on every node. Null texts count as empty: no ids, empty text.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        sizes, ids, decoded = piece_tokenizer(model).encode(texts)
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32))), decoded]

    return add_from_text(docs, compute, "ids array<int>, decoded string", drop=drop)
