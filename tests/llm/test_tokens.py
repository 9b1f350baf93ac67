"""Token ids against the tokenizers' own libraries, best fit against a plain version, files against what went in."""

from __future__ import annotations

import itertools
import random
import string

import numpy as np
import pyarrow as pa
import pytest

from geofuse.llm import packing, pieces, token_files
from geofuse.llm.tokens import ID, ByteTokenizer, byte_tokenizer, piece_tokenizer, tokenizer_file

ODD = list(" \n\t ab.,'s'll1٣é▁ 　\x1c漢😀") + ["  ", " the", "don't", "\n\n", "▁▁", "<|endoftext|>", "<s>", "\x85", "ﬁ", "\xa0", "\u2003", "\u3000", "\u1680", "é", "à", "\x1f", "\u200b"]
# Made-up documents: null and empty texts, a repeated row, a null id and a text longer than a window.
ROWS = [(3, "a b c"), (1, None), (2, ""), (3, "a b c"), (None, "no id"), (9, "word " * 700), (4, "x  y")]


def byte_ids(path, texts):
    sizes, ids = byte_tokenizer(path).encode(pa.array(texts, pa.string()))
    return [i.tolist() for i in np.split(ids, np.cumsum(sizes)[:-1])]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(1)
    return ["".join(pick.choice(ODD) for _ in range(pick.randrange(30))) for _ in range(4000)]


def test_byte_ids_equal_the_library(texts):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert byte_ids(path, texts) == expected


def test_runs_of_millions_of_characters():
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    texts = [" " * 1_500_000 + "a", "\n" * 5_000_000, "x" + "\n " * 500_000 + "y", "a b" * 300_000, "<|endoftext|>" + "\t" * 1_000_000]
    assert byte_ids(path, texts) == [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_piece_ids_and_decoded_text_equal_the_library(texts):
    tokenizer = piece_tokenizer(tokenizer_file("piece_bpe_32k.model"))
    sizes, ids, decoded = tokenizer.encode(pa.array(texts))
    expected = tokenizer.model.encode(texts)
    assert [i.tolist() for i in np.split(ids, np.cumsum(sizes)[:-1])] == expected
    assert decoded.to_pylist() == tokenizer.model.decode(expected)


def test_pieces_keep_odd_rows(documents):
    rows = pieces.encode_and_decode(documents(ROWS), tokenizer_file("piece_bpe_32k.model")).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in rows) == sorted((i or 0, t or "") for i, t in ROWS)
    assert all(r.ids == [] for r in rows if not r.text)


def best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        room = min((r for r in rooms if r >= length), default=None)
        rooms.append((capacity if room is None else rooms.pop(rooms.index(room))) - length)
    return sorted(rooms)


@pytest.mark.parametrize("capacity", [1, 7, 16, 50])
def test_plan_is_best_fit_decreasing(capacity):
    pick = random.Random(capacity)
    for _ in range(60):
        lengths = [pick.randint(1, capacity) for _ in range(pick.randint(0, 80))]
        counts = {n: lengths.count(n) for n in lengths}
        plan, windows = packing.best_fit_plan(counts, capacity), {}
        for length, number in counts.items():
            for rank in range(number):
                _, first, each, window, offset = [r for r in plan if r[0] == length and r[1] <= rank][-1]
                more, nth = divmod(rank - first, each)
                windows.setdefault(window + more, []).append((offset + nth * length, length))
        for own in windows.values():
            ends = [0, *(at + n for at, n in sorted(own))]
            assert [at for at, _ in sorted(own)] == ends[:-1]
        assert sorted(windows) == list(range(len(windows)))
        assert sorted(capacity - sum(n for _, n in own) for own in windows.values()) == best_fit(lengths, capacity)


def test_sequences_hold_every_id_once(documents):
    path = tokenizer_file("byte_bpe_50k.json")
    packed = packing.pack(packing.token_pieces(documents(ROWS), path, end_id=1, capacity=64), 64).cache()
    whole = {r.sequence_id: np.frombuffer(r.input_ids, ID) for r in packing.sequences(packed).collect()}
    assert all(len(ids) <= 64 for ids in whole.values())
    for r in packed.collect():
        assert whole[r.sequence_id][r.offset : r.offset + r.length].tobytes() == bytes(r.ids)
    assert sum(map(len, whole.values())) == sum(len(i) + 1 for i in byte_ids(path, [t or "" for _, t in ROWS]))


def test_nothing_to_pack(documents):
    assert packing.pack(packing.token_pieces(documents([]), tokenizer_file("byte_bpe_50k.json"), 1, 64), 64).count() == 0


@pytest.mark.parametrize("number", [0, 1, 1023, 1024, 1025, 9000])
@pytest.mark.parametrize("most", [1, 50_000, 2**32])
def test_blocks_give_back_their_ids(number, most):
    rng = np.random.default_rng(number)
    ids = rng.integers(0, most, number, dtype=np.uint32)
    ids[: number // 50] = 2**32 - 1  # exceptions
    parts = token_files.file_parts(token_files.file_bytes([1], [ids]))
    assert (token_files.unpack_ids(parts, 0, number) == ids).all()
    assert (token_files.unpack_ids(parts, number // 3, number // 2) == ids[number // 3 :][: number // 2]).all()


def test_files_hold_documents_in_order(spark, documents):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = token_files.read_token_files(spark, token_files.write_token_files(documents(ROWS), path, end_id=2)).collect()
    rows.sort(key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 3, 4, 9]
    assert [r.start for r in rows] == [0, *np.cumsum([len(r.ids) // 4 for r in rows])[:-1]]
    texts = {i: t for i, t in ROWS}
    assert all(np.frombuffer(r.ids, ID).tolist() == [*byte_ids(path, [texts[r.doc_id] or ""])[0], 2] for r in rows)


def test_words_of_a_large_vocabulary_are_encoded_once(monkeypatch):
    # Made-up words of four letters, nearly half a million of them.
    words = ["".join(w) for w in itertools.product(string.ascii_lowercase, repeat=4)]
    texts = [pa.array([" ".join(words[at : at + 60_000])]) for at in range(0, len(words), 60_000)]
    tokenizer, sent = ByteTokenizer(tokenizer_file("byte_bpe_50k.json")), []
    library = ByteTokenizer._library
    monkeypatch.setattr(ByteTokenizer, "_library", lambda self, *chunks: sent.append(sum(map(len, chunks))) or library(self, *chunks))
    first = [tokenizer.encode(t)[1].tolist() for t in texts]
    once = sum(sent)
    assert [tokenizer.encode(t)[1].tolist() for t in texts] == first
    assert sum(sent) == once > 400_000
