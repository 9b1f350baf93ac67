"""Token ids of texts.

Ids travel as bytes: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geofuse.llm.words import byte_table, numbered, string_bytes

ID = np.dtype("<u4")
BATCH_BYTES = 8 << 20
#: Distinct words whose ids a worker keeps between batches (about 200 bytes each).
KEPT_WORDS = 300_000
#: Distinct chunks whose ids a worker keeps (about 200 bytes each).
KEPT_CHUNKS = 1_000_000
#: Chunks that go to the library as one text.
LINES = 1_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... (size numbers) for each pair, joined."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def text_slices(texts: pa.Array, most: int = BATCH_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts without nulls) in slices of about `most` bytes; a longer text stands alone."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def merged(counts: np.ndarray, ids: np.ndarray, other: np.ndarray, whole: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Counts and ids of all texts, where those marked in `other` have none yet and theirs are in `whole`."""
    counts = counts.copy()
    counts[other] = [len(i) for i in whole]
    all_ids, from_whole = np.empty(counts.sum(), ID), np.repeat(other, counts)
    all_ids[~from_whole], all_ids[from_whole] = ids, [i for x in whole for i in x]
    return counts, all_ids


class ByteTokenizer:
    """Ids of a byte-level BPE vocabulary kept as a tokenizers JSON file, as that library gives them.

    The library first splits texts by a pattern in which no part reaches past a single space before a word, out
    of a run of white space but for its last character, or from letters to digits or marks. So texts are cut at these places, each distinct
    chunk is encoded once by the library, and ids are joined back by position. Texts with the string of an added token,
    at which the library splits before that, are encoded whole.
    """

    WHITE = byte_table(b" \t\n\v\f\r") > 0
    #: White space beyond ASCII: two bytes with these second ones, or three with these last ones.
    WIDER = {b"\xc2": b"\x85\xa0", b"\xe1\x9a": b"\x80", b"\xe2\x80": bytes([*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF]), b"\xe2\x81": b"\x9f", b"\xe3\x80": b"\x80"}
    #: ASCII letters, digits and marks; tokens never hold two of these kinds. An apostrophe can go with letters.
    KIND = byte_table(bytes([*range(65, 91), *range(97, 123)]), bytes(range(48, 58)), bytes(b for b in range(33, 127) if not chr(b).isalnum() and b != 39))

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.added = "|".join(re.escape(t.content) for t in self.model.get_added_tokens_decoder().values())
        self.line = self.model.encode("\n").ids[0]
        self.kept: dict[str, int] = {}
        self.ids, self.sizes = np.empty(0, ID), np.empty(0, np.int64)

    def _white(self, raw: np.ndarray) -> np.ndarray:
        white = self.WHITE[raw]
        for start, ends in self.WIDER.items():
            at = np.flatnonzero(raw[: len(raw) - len(start)] == start[0])
            for k, byte in enumerate(start[1:], 1):
                at = at[raw[at + k] == byte]
            at = at[np.isin(raw[at + len(start)], list(ends))]
            for k in range(len(start) + 1):
                white[at + k] = True
        return white

    def _starts(self, raw: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Where chunks start; first: where texts do."""
        white, own = self._white(raw), np.zeros(len(raw) + 1, bool)
        own[first] = True
        starts = own.copy()
        starts[1:-1] |= white[1:] & ~white[:-1]
        word = np.flatnonzero(white[:-1] & ~white[1:] & ~own[1:-1]) + 1  # words after white space
        before = word - 1
        while (follows := (raw[before] & 0xC0) == 0x80).any():
            before = before - follows
        starts[before] = True
        starts[word[raw[before] != 32]] = True
        kind = self.KIND[raw]
        starts[1:-1] |= (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
        return np.flatnonzero(starts[:-1])

    def _library(self, words: list[str], spaces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each chunk, and all ids. Words go to the library as lines of one text, which keeps them apart."""
        texts = ("\n".join([*words[at : at + LINES], ""]) for at in range(0, len(words), LINES))
        found = [np.array(self.model.encode_batch_fast([t], add_special_tokens=False)[0].ids, ID) for t in texts]
        lines = np.concatenate([np.empty(0, ID), *found])
        ended = lines == self.line
        others = [e.ids for e in self.model.encode_batch_fast(spaces, add_special_tokens=False)]
        counts = np.append(np.diff(np.flatnonzero(ended), prepend=-1) - 1, [len(o) for o in others])
        return counts.astype(np.int64), np.append(lines[~ended], np.array([i for o in others for i in o], ID))

    def _places(self, chunks: list[str]) -> np.ndarray:
        """Where the ids of each chunk are in the table, which has them after this."""
        new = [c for c in chunks if c not in self.kept]
        if len(self.kept) + len(new) > KEPT_CHUNKS or len(self.ids) > 8 * KEPT_CHUNKS:
            self.kept, self.ids, self.sizes, new = {}, self.ids[:0], self.sizes[:0], chunks
        if new:
            words, spaces = [c for c in new if not c.isspace()], [c for c in new if c.isspace()]
            sizes, ids = self._library(words, spaces)
            self.kept.update(zip([*words, *spaces], range(len(self.sizes), len(self.sizes) + len(new)), strict=True))
            self.sizes, self.ids = np.append(self.sizes, sizes), np.append(self.ids, ids)
        return np.fromiter(map(self.kept.__getitem__, chunks), np.int64, len(chunks))

    def _ids_at(self, places: np.ndarray) -> np.ndarray:
        """The ids at these places of the table, joined."""
        ends = np.concatenate([[0], np.cumsum(self.sizes)]) * ID.itemsize
        table = pa.Array.from_buffers(pa.large_binary(), len(self.sizes), [None, pa.py_buffer(ends), pa.py_buffer(self.ids)])
        return np.frombuffer(table.take(pa.array(places)).buffers()[2] or b"", ID)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each text, all ids in order); texts: strings without nulls."""
        whole = pc.match_substring_regex(texts, self.added) if self.added else pa.repeat(False, len(texts))
        cut = pc.if_else(whole, "", texts)
        ends = np.cumsum(pc.binary_length(cut).to_numpy(zero_copy_only=False).astype(np.int64))
        raw = string_bytes(cut)
        starts = self._starts(raw, np.concatenate([[0], ends[:-1]]))
        at, chunks = numbered(raw, starts)
        at = self._places(chunks.to_pylist())[at]
        sizes = self.sizes[at]
        ids = self._ids_at(at)
        before = np.concatenate([[0], np.cumsum(sizes)])
        counts = np.diff(before[np.searchsorted(starts, np.concatenate([[0], ends]))])
        if not pc.any(whole).as_py():
            return counts, ids
        others = self.model.encode_batch_fast(texts.filter(whole).to_pylist(), add_special_tokens=False)
        return merged(counts, ids, whole.to_numpy(zero_copy_only=False), [e.ids for e in others])


class PieceTokenizer:
    """A SentencePiece model whose pieces hold the white space marker only at their start.

    No piece then reaches from a word into the space after it. So texts are cut at their spaces,
    each distinct word is segmented once by the library, and ids are joined back by position.
    Texts with runs of spaces, or with one at either end, are segmented whole, because runs of
    markers form pieces of their own.
    """

    ODD = "[ ▁][ ▁]|^[ ▁]|[ ▁]$|▁|\x00"

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.vocab_size()))
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{path} has pieces that cross white space")
        self.kept: dict[str, tuple[bytes, str]] = {}

    def _segmented(self, words: list[str]) -> list[tuple[bytes, str]]:
        """(ids, text that they decode to) of each distinct word."""
        new = [w for w in words if w not in self.kept]
        if len(self.kept) + len(new) > KEPT_WORDS:
            self.kept.clear()
            new = words
        for at in range(0, len(new), 20_000):
            part = new[at : at + 20_000]
            ids = self.model.encode(part, num_threads=1)
            for w, i, text in zip(part, ids, self.model.decode(ids, num_threads=1), strict=True):
                self.kept[w] = np.array(i, ID).tobytes(), text
        return [self.kept[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """(number of ids of each text, all ids in order, decoded texts); texts: strings without nulls."""
        odd = pc.match_substring_regex(texts, self.ODD)
        lists = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        words, ends = lists.flatten().dictionary_encode(), lists.offsets.to_numpy()
        made = self._segmented(words.dictionary.to_pylist())
        at = words.indices.to_numpy()
        table, sizes = np.frombuffer(b"".join(m[0] for m in made), ID), np.array([len(m[0]) // 4 for m in made])
        ids = table[ranges((np.cumsum(sizes) - sizes)[at], sizes[at])]
        counts = np.diff(np.concatenate([[0], np.cumsum(sizes[at])])[ends])
        decoded = pa.array([m[1] for m in made], pa.string()).take(words.indices)
        decoded = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, decoded), " ")
        if not pc.any(odd).as_py():
            return counts, ids, decoded
        whole = [self.model.encode(t) for t in texts.filter(odd).to_pylist()]
        decoded = pc.replace_with_mask(decoded, odd, pa.array(map(self.model.decode, whole), pa.string()))
        return *merged(counts, ids, odd.to_numpy(zero_copy_only=False), whole), decoded


def ended_ids(texts: pa.Array, path: str, end_id: int) -> Iterator[np.ndarray]:
    """The ids of each text, with end_id after them; null texts count as empty."""
    for _, part in text_slices(texts, 4 << 20):
        counts, ids = byte_tokenizer(path).encode(part)
        ends = np.cumsum(counts)
        yield from np.split(np.insert(ids, ends, end_id), (ends + np.arange(1, len(ends) + 1))[:-1])


@cache
def byte_tokenizer(path: str) -> ByteTokenizer:
    """One for each worker process, so that its table of chunks serves all its tasks."""
    return ByteTokenizer(path)


@cache
def piece_tokenizer(path: str) -> PieceTokenizer:
    """One for each worker process, so that its table of words serves all its tasks."""
    return PieceTokenizer(path)
