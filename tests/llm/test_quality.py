"""Quality rules: counts against a plain version, verdicts on made-up prose and junk."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from geofuse.llm import quality

ODD = ["a", "b", "B", "é", "#", "$", "<x>", "漢字", " ", " ", " ", "  ", "\t", "\n", "\n", "\r\n", "\v", "a b a b a b", "1,5", "\x1c"]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            inside |= set(range(i, i + 5))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_counts_equal_a_plain_version():
    pick = random.Random(1)
    texts = ["", "\n", " ", *("".join(pick.choice(ODD) for _ in range(pick.choice([1, 5, 40, 400]))) for _ in range(800))]
    measures = quality.measure(pa.array(texts))[0]
    assert list(zip(*(measures[m].tolist() for m in quality.MEASURES), strict=True)) == [plain_counts(t) for t in texts]


def test_distance_is_that_of_jensen_and_shannon():
    found = quality.distance(np.array([[1, 1, 0], [0, 0, 3], [2, 0, 2], [0, 0, 0]]), np.array([0.5, 0.5, 0]))
    assert found == pytest.approx([0, 1, 0.7071, 0], abs=1e-4)


def prose(pick, small, number):
    """Made-up sentences in which every other word is a common one."""
    words = [pick.choice(small) if n % 2 else "".join(pick.choice("aeioubdfglmnrst") for _ in range(6)) for n in range(number)]
    return " ".join(w + "." * (n % 9 == 8) for n, w in enumerate(words))


def test_prose_stays_and_junk_goes(spark):
    pick = random.Random(2)
    small = {"en": ["the", "of", "and", "to", "in"], "de": ["der", "die", "und", "in", "zu"]}
    rows = [(lang, prose(pick, small[lang], pick.randint(12, 300)), True) for lang in small for _ in range(150)]
    rows += [(None, prose(pick, small["de"], 200), True), ("xx", prose(pick, small["en"], 200), True)]
    rows += [(lang, " | ".join(prose(pick, [], 1).upper() for _ in range(150)), False) for lang in ("en", "de", None)]
    rows += [("en", "buy now " * 40, False), ("en", "too short", False), ("en", "", False), (None, None, False)]
    docs = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "doc_id long, lang string, text string, expected boolean, kept string")
    found = quality.judge(docs, quality.references(docs)).collect()
    assert len(found) == len(rows) and [r for r in found if r.kept != r.expected] == []


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert quality.judge(docs, quality.references(docs)).collect() == []
