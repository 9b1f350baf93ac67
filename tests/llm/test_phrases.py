"""Phrases against counts made one by one."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from unittest.mock import MagicMock

import pyarrow as pa
import pytest

from geofuse.llm import phrases


def slow_collocations(rows, least, inside, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, 5):
                counts[lang or "und"].update(" ".join(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if " " not in p)
        candidates = {p: c for p, c in f.items() if " " in p and c >= least}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and f" {p} " in f" {q} " and 100 * c >= inside * a for q, c in candidates.items()):
                continue
            words = p.split(" ")
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])], k) for k in range(1, len(words))]
            score, _, left, right = min((2000000 * a // (one + two), k, one, two) for one, two, k in cuts)
            scored.append((-score, -a, p.encode(), left, right))
        found += [(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("least, inside, top", [(3, 80, 2000), (2, 50, 40), (1, 100, 2000)])
def test_phrases_equal_plain_counts(spark, monkeypatch, least, inside, top):
    monkeypatch.setattr(phrases, "GROUP_BYTES", 2000)
    pick = random.Random(least)
    some = ["a", "B", "é", "É", "new", "York", "city", "x\x1cy", "of", "the", "#", "😀"]
    fixed = ["New York city hall", "of the", "the new york"]

    def text():
        return "".join(pick.choice([*some, *fixed]) + pick.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", " ! "]) for _ in range(pick.choice([0, 1, 5, 60])))

    rows = [(pick.choice(["en", "en", "de", None]), text()) for _ in range(250)] + [("en", None), ("en", ""), ("fr", " . ")] + [("en", "the same copy of a text")] * 30
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    assert sorted(map(tuple, phrases.collocations(docs, least, inside, top).collect())) == slow_collocations(rows, least, inside, top)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_edges_of_a_slice_leave_in_parts(spark):
    docs, groups = MagicMock(), 64
    phrases.phrase_counts(docs, [], 1, groups)
    send = docs.mapInArrow.call_args.args[0]
    text = " ".join(f"w{k % 997} v{k % 991}" for k in range(5000))
    sent = list(send(iter([pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})])))
    assert max(len(batch) for batch in sent) <= groups // phrases.PARTS
    lines = [pa.decompress(edges, size, "zstd", asbytes=True) for batch in sent for size, edges in zip(*batch.select(["size", "edges"]).to_pydict().values(), strict=True)]
    assert sum(int(line.rsplit(b"\t", 1)[1]) for line in b"".join(lines).splitlines()) == 9999
    assert len({group for batch in sent for group in batch["group"].to_pylist()}) == sum(map(len, sent))
