"""Rules that tell prose from junk: repetition, and distance from how a language is written.

Each language has two reference histograms, counted over all its documents: how often characters of
each class occur, and how often each of its most common words does. A document is compared with them
by the Jensen-Shannon distance, from 0 (the same shares) to 1 (nothing in common). Menus, tables, shouting
and text sown with symbols have other characters, and lists of keywords lack the small words of prose.
Short documents differ from any reference by chance. What chance alone explains is allowed for, and
those under the minimum lengths aren't compared.

Words are what lies between ASCII white space. Null texts count as empty, null languages as `und`; such
documents, and those in languages with few words in all, are held against the nearest reference. Columns of the input that clash with results are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geofuse.llm.frames import add_from_text, stored
from geofuse.llm.tokens import text_slices
from geofuse.llm.words import Runs, byte_table, joined, numbered, runs, string_bytes

WHITE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CLASSES = {
    "lower": bytes(range(97, 123)),
    "upper": bytes(range(65, 91)),
    "digit": b"0123456789",
    "space": b" \t",
    "line": b"\n\v\f\r",
    "mark": b".,;:!?'\"()-",
    "symbol": SYMBOLS,
    "other letter": bytes(range(0xC2, 0xF5)),  # first bytes of characters beyond ASCII
    "rest": bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in b".,;:!?'\"()-" + SYMBOLS),
}
CLASS_OF = byte_table(*CLASSES.values())
IS_WHITE = byte_table(WHITE) > 0
FOLLOWS = byte_table(bytes(range(0x80, 0xC0))) > 0  # second and later bytes of a character

COMMON_WORDS = 60
#: Words that a language needs for references of its own.
LEAST_REFERENCE = 5000
#: Words of a repeated run, and the least number of words a document needs.
REPEAT, LEAST_WORDS = 5, 10
#: Greatest distances of prose, and the lengths from which documents are compared.
CLASS_LIMIT, WORD_LIMIT = 0.25, 0.35
LEAST_CHARACTERS, LEAST_COMPARED_WORDS = 200, 40
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass
class References:
    """Shares of character classes, common words and their shares (with the share of all others), by language."""

    classes: dict[str, np.ndarray]
    words: dict[str, dict[str, int]]
    shares: dict[str, np.ndarray]


def _counts(texts: pa.Array) -> tuple[Runs, np.ndarray]:
    raw = string_bytes(joined(texts))
    return runs(raw, IS_WHITE[raw]), np.bincount(CLASS_OF[raw], minlength=len(CLASSES) + 1)[1:]


def _language(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")


def references(docs: DataFrame) -> References:
    """Count all documents (lang, text). One row for each language, class and common word reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                own = batch.column(1).filter(pc.equal(batch.column(0), lang))
                for _, texts in text_slices(own, 32 << 20):
                    found, classes = _counts(texts)
                    number = np.bincount(found.ids[found.is_word], minlength=len(found.names))
                    names = [*found.names.filter(pa.array(number > 0)).to_pylist(), *CLASSES]
                    kinds = [*["word"] * int((number > 0).sum()), *["class"] * len(CLASSES)]
                    counts = np.concatenate([number[number > 0], classes])
                    yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(names)), pa.array(kinds), pa.array(names), pa.array(counts, pa.int64())], names=["lang", "kind", "name", "n"])

    counted = _language(docs).mapInArrow(run, "lang string, kind string, name string, n long")
    counted = stored(counted.groupBy("lang", "kind", "name").agg(F.sum("n").alias("n")), "text-counts")
    totals = {(r["lang"], r["kind"]): r["n"] for r in counted.groupBy("lang", "kind").agg(F.sum("n").alias("n")).collect()}
    often = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "name")
    large = [lang for (lang, kind), n in totals.items() if kind == "word" and lang != "und" and n >= LEAST_REFERENCE]
    made = References({}, {}, {})
    for r in counted.withColumn("nth", F.row_number().over(often)).filter((F.col("nth") <= COMMON_WORDS) & F.col("lang").isin(large)).orderBy("nth").collect():
        share = r["n"] / max(1, totals[r["lang"], r["kind"]])
        if r["kind"] == "class":
            made.classes.setdefault(r["lang"], np.zeros(len(CLASSES)))[list(CLASSES).index(r["name"])] = share
        else:
            made.words.setdefault(r["lang"], {})[r["name"]] = r["nth"] - 1
            made.shares.setdefault(r["lang"], np.zeros(COMMON_WORDS + 1))[r["nth"] - 1] = share
    for shares in made.shares.values():
        shares[-1] = max(0.0, 1 - shares.sum())
    return made


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of counts from a reference; rows without any count have none."""
    own = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    middle = (own + reference) / 2

    def information(p: np.ndarray) -> np.ndarray:
        return np.where(p > 0, p * np.log2(np.where(p > 0, p, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)

    away = np.sqrt(np.maximum(0, information(own) + information(np.broadcast_to(reference, own.shape))) / 2)
    return np.where(counts.sum(axis=1) > 0, away, 0)


def _by_chance(counts: np.ndarray) -> np.ndarray:
    """Distance expected of a sample as small as each row of counts."""
    used = (counts > 0).sum(axis=1)
    return np.sqrt(used / (8 * np.log(2) * np.maximum(1, counts.sum(axis=1))))


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the values before each end, from the end before it."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[np.concatenate([[0], ends])])


def _repeated(doc: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Whether each word lies in a run of REPEAT words that its document holds twice or more."""

    def together(high: np.ndarray, low: np.ndarray) -> np.ndarray:
        return np.unique(high * (int(low.max(initial=0)) + 1) + low, return_inverse=True)[1]

    one = together(doc, word.astype(np.int64))  # equal words of different documents differ, so runs don't cross
    if len(one) < REPEAT:
        return np.zeros(len(one), bool)
    key = one[: len(one) - REPEAT + 1]
    for k in range(1, REPEAT):
        key = together(key, one[k : k + len(key)])
    often = np.flatnonzero(np.bincount(key)[key] > 1)
    inside = np.zeros(len(one), bool)
    for k in range(REPEAT):
        inside[often + k] = True
    return inside


def measure(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, Runs, np.ndarray]:
    """MEASURES of each text, its characters by class, the words of all texts, and each word's text."""
    raw = string_bytes(joined(texts))
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    white, classes = IS_WHITE[raw], CLASS_OF[raw]
    found = runs(raw, white)
    doc = np.searchsorted(ends, found.starts[found.is_word], side="right")
    by_class = np.stack([_sums(classes == k, ends) for k in range(1, len(CLASSES) + 1)], axis=1)
    by_class[:, list(CLASSES).index("line")] -= 1  # the line feed after each text

    starts = np.concatenate([[0], np.flatnonzero(raw == 10)[:-1] + 1])
    lines = numbered(raw, starts)[0]
    holds = np.concatenate([[0], np.cumsum(~white)])
    full = holds[np.append(starts[1:], len(raw))] > holds[starts]
    line_doc = np.searchsorted(ends, starts[full], side="right")
    _, first = np.unique(line_doc * (len(starts) + 1) + lines[full], return_index=True)
    again = np.ones(len(line_doc), bool)
    again[first] = False

    number = np.bincount(doc, minlength=len(texts))
    measures = {
        "n_words": number,
        "word_chars": _sums(~white & ~FOLLOWS[raw], ends),
        "n_symbols": by_class[:, list(CLASSES).index("symbol")],
        "n_dup_lines": np.bincount(line_doc[again], minlength=len(texts)),
        "n_repeat_words": np.bincount(doc[_repeated(doc, found.ids[found.is_word])], minlength=len(texts)),
    }
    return measures, by_class, found, doc


def distances(lang: list[str], by_class: np.ndarray, found: Runs, doc: np.ndarray, known: References) -> tuple[np.ndarray, np.ndarray]:
    """How much further each text is from its language's references than chance explains: characters, words."""
    away = np.zeros((2, len(lang)))
    names, word = found.names.to_pylist(), found.ids[found.is_word]
    languages = np.array(lang, object)
    for which in sorted(set(lang)):
        rows = np.flatnonzero(languages == which)
        own = [which] if which in known.shares else sorted(known.shares)
        nearest = np.full((2, len(rows)), np.inf)
        at = np.full(len(lang), -1)
        at[rows] = np.arange(len(rows))
        mine = at[doc] >= 0
        for other in own:
            place = np.array([known.words[other].get(n, COMMON_WORDS) for n in names], np.int64)
            cells = at[doc[mine]] * (COMMON_WORDS + 1) + place[word[mine]]
            words = np.bincount(cells, minlength=len(rows) * (COMMON_WORDS + 1)).reshape(len(rows), -1)
            both = distance(by_class[rows], known.classes[other]) - _by_chance(by_class[rows]), distance(words, known.shares[other]) - _by_chance(words)
            closer = both[0] / CLASS_LIMIT + both[1] / WORD_LIMIT < nearest[0] / CLASS_LIMIT + nearest[1] / WORD_LIMIT
            nearest[:, closer] = np.stack(both)[:, closer]
        away[:, rows] = np.where(np.isfinite(nearest), nearest, 0)
    return away[0], away[1]


def judge(docs: DataFrame, known: References) -> DataFrame:
    """docs without text, with MEASURES, base_failed, class_distance, word_distance and kept.

    base_failed: under LEAST_WORDS words, or more than a fifth of them in repeated runs. kept: neither that, nor
    too far from the language's references.
    """

    def compute(texts: pa.Array, lang: pa.Array) -> list[pa.Array]:
        measures, by_class, found, doc = measure(texts)
        far = distances(lang.to_pylist(), by_class, found, doc, known)
        words = measures["n_words"]
        failed = (words < LEAST_WORDS) | (100 * measures["n_repeat_words"] > 20 * words)
        odd = (far[0] > CLASS_LIMIT) & (by_class.sum(axis=1) >= LEAST_CHARACTERS) | (far[1] > WORD_LIMIT) & (words >= LEAST_COMPARED_WORDS)
        return [*(pa.array(measures[m], pa.int64()) for m in MEASURES), pa.array(failed), *map(pa.array, far), pa.array(~failed & ~odd)]

    added = ", ".join([*(f"{m} long" for m in MEASURES), "base_failed boolean, class_distance double, word_distance double, kept boolean"])
    return add_from_text(docs.withColumn("_lang", F.coalesce("lang", F.lit("und"))), compute, added, drop=("text", "_lang"), more=("_lang",))
