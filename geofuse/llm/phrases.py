"""Phrases whose words stand together more often than their parts stand elsewhere, by language.

The counts of all phrases come from a weighted de Bruijn graph. Its edges are runs of LONGEST words, which
lead from their first words to their last; each place in the corpus adds 1 to one edge. So a shorter phrase
isn't counted on its own: its count is the flow that leaves its node, that is the sum of the edges that begin with
it, and of the runs that the end of a piece cuts short right after it or later. Where all flow of a node goes on along one edge,
the path is compacted: the shorter phrase always lies in the longer one, so only its count is kept.

Edges are summed within a few megabytes of text before they are shuffled. They meet by their first two
words; the edges of a pair that is common everywhere are spread further, and its sums are added up afterwards.

Texts are split into pieces at punctuation marks and line ends, and pieces into words at spaces and tabs. Letters A-Z
count as lower case, null texts as empty and null languages as `und`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geofuse.llm.frames import stored
from geofuse.llm.tokens import text_slices
from geofuse.llm.words import byte_table, joined, runs, string_bytes

LONGEST = 4
IS_GAP = byte_table(b" \t.,;:!?\n\v\f\r") > 0
PIECE_END = r"[.,;:!?\n\v\f\r]"
#: Text whose edges are summed before the shuffle, and text whose edges one group holds after it.
SLICE_BYTES, GROUP_BYTES = 8 << 20, 8 << 20
#: Parts in which the edges of a slice are spelled out, since their text takes far more memory than their numbers.
PARTS = 8
#: A pair of words is common if it has at least this share of all pairs, so there are few.
COMMON = 1 / 1000
#: Edges travel as compressed lines: two words, the rest and the count, with tabs between them.
EDGES = csv.ParseOptions(delimiter="\t", quote_char=False)


@dataclass
class Words:
    """The words of a slice as numbers into names, and how many words their piece has from each on (LONGEST at most)."""

    ids: np.ndarray
    names: pa.Array
    left: np.ndarray

    def pairs(self) -> np.ndarray:
        """The first two words of each place that has two, as one number."""
        at = np.flatnonzero(self.left > 1)
        return self.ids[at].astype(np.int64) * len(self.names) + self.ids[at + 1]


def _words(texts: pa.Array) -> Words:
    raw = string_bytes(pc.ascii_lower(joined(texts)))
    found = runs(raw, IS_GAP[raw])
    at = np.flatnonzero(found.is_word)
    ends = pc.match_substring_regex(found.names, PIECE_END).to_numpy(zero_copy_only=False)
    last = ends[found.ids[at + 1]]  # a gap follows every word, as each text ends with a line feed
    until = np.flatnonzero(last)[np.cumsum(last) - last]
    return Words(found.ids[at], found.names, np.minimum(LONGEST, until - np.arange(len(at)) + 1))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """Columns lang and text, slice by slice and language by language."""
    for batch in batches:
        for lang in pc.unique(batch.column(0)).to_pylist():
            for _, texts in text_slices(batch.column(1).filter(pc.equal(batch.column(0), lang)), SLICE_BYTES):
                yield lang, _words(texts)


def _spelled(names: pa.Array, *ids: np.ndarray) -> pa.Array:
    return pc.binary_join_element_wise(*(names.take(pa.array(i)) for i in ids), " ")


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, phrase, size, n): every word (size 1), and the pairs (size 2) that are common in some slice of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _slices(batches):
            number = np.bincount(words.ids, minlength=len(words.names))
            used = np.flatnonzero(number)
            pairs, often = np.unique(words.pairs(), return_counts=True)
            common = often >= COMMON / 2 * often.sum()
            both = [words.names.take(pa.array(used)), _spelled(words.names, *np.divmod(pairs[common], max(1, len(words.names))))]
            sizes = np.repeat([1, 2], [len(used), common.sum()])
            counts = np.concatenate([number[used], often[common]])
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(sizes)), pa.concat_arrays(both), pa.array(sizes, pa.int32()), pa.array(counts, pa.int64())], names=["lang", "phrase", "size", "n"])

    counted = docs.mapInArrow(run, "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def _edges(words: Words) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct runs of a slice, as LONGEST arrays of words (-1: none), and how often each occurs."""
    at = np.flatnonzero(words.left > 1)
    ids, size = np.append(words.ids, np.full(LONGEST, -1, np.int32)), np.int64(len(words.names) + 1)
    word = [np.where(words.left[at] > k, ids[at + k], -1) for k in range(LONGEST)]
    first, rest = word[0] * size + word[1], (word[2] + 1) * size + word[3] + 1
    order = np.lexsort((rest, first))
    first, rest = first[order], rest[order]
    new = np.flatnonzero(np.concatenate([[True] * min(1, len(at)), (first[1:] != first[:-1]) | (rest[1:] != rest[:-1])]))
    return [w[order[new]] for w in word], np.diff(np.append(new, len(at)))


def _lines(names: pa.Array, word: list[np.ndarray], n: np.ndarray) -> pa.Array:
    """Runs and their counts as text."""
    names = pa.concat_arrays([names, pa.array([""])])
    rest = pc.utf8_rtrim(_spelled(names, word[2] % len(names), word[3] % len(names)), " ")
    return pc.binary_join_element_wise(_spelled(names, word[0], word[1]), rest, pc.binary_join_element_wise(pa.array(n).cast(pa.string()), "", "\n"), "\t")


def phrase_counts(docs: DataFrame, common: list[tuple[str, str]], least: int, groups: int) -> DataFrame:
    """(lang, phrase, size, n) of the phrases of 2 to LONGEST words that occur `least` times or more.

    common: pairs (lang, phrase) whose edges are spread over all groups.
    """
    spread = pa.array([f"{lang} {pair}" for lang, pair in common], pa.string())

    def is_common(lang: pa.Array | str, first: pa.Array) -> pa.Array:
        return pc.is_in(pc.binary_join_element_wise(lang, first, " "), spread)

    def sent(lang: str, words: Words) -> Iterator[pa.RecordBatch]:
        """The edges of a slice, packed for each group."""
        word, n = _edges(words)
        digests = np.append(pd.util.hash_array(words.names.to_numpy(zero_copy_only=False), categorize=False), np.uint64(0))
        key = digests[word[0]] * np.uint64(3) + digests[word[1]]
        far = is_common(lang, _spelled(words.names, word[0], word[1])).to_numpy(zero_copy_only=False)
        key += np.where(far, digests[word[2]] * np.uint64(5) + digests[word[3]] * np.uint64(7), np.uint64(0))
        group = ((key ^ (key >> np.uint64(32))) % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        own, starts = np.unique(group[order], return_index=True)
        ends = np.append(starts[1:], len(order))
        for part in np.array_split(np.arange(len(own)), PARTS):
            if len(part):
                first = starts[part[0]]
                at = order[first : ends[part[-1]]]
                lines = _lines(words.names, [w[at] for w in word], n[at])
                raw = [string_bytes(lines.slice(a - first, b - a)) for a, b in zip(starts[part], ends[part], strict=True)]
                packed = [pa.compress(pa.py_buffer(r), "zstd", asbytes=True) for r in raw]
                columns = [pa.array(own[part], pa.int64()), pa.repeat(pa.scalar(lang, pa.string()), len(part)), pa.array(map(len, raw), pa.int64()), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["group", "lang", "size", "edges"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _slices(batches):
            yield from sent(lang, words)

    def flow(packed: pa.Table) -> pa.Table:
        """Counts of the phrases that begin with each pair, from the edges that leave it."""
        lines = b"".join(pa.decompress(e, n, "zstd", asbytes=True) for e, n in zip(packed["edges"].to_pylist(), packed["size"].to_pylist(), strict=True))
        edges = csv.read_csv(pa.BufferReader(lines), csv.ReadOptions(use_threads=False, column_names=["first", "rest", "n"]), EDGES, csv.ConvertOptions(column_types={"first": pa.string(), "rest": pa.string(), "n": pa.int64()}))
        del lines
        lang, edges = packed["lang"][0], edges.combine_chunks()
        levels = []
        third = pc.replace_substring_regex(edges["rest"], " .*", "")
        for size, more in ((2, None), (3, third), (4, edges["rest"])):
            keys = edges.select(["first", "n"]).append_column("more", pa.array([""] * len(edges)) if more is None else more)
            if size > 2:
                keys = keys.filter(pc.not_equal(more, "") if size == 3 else pc.match_substring(more, " "))
            sums = keys.group_by(["first", "more"], use_threads=False).aggregate([("n", "sum")])
            sums = sums.filter(pc.or_(pc.greater_equal(sums["n_sum"], least), is_common(lang, sums["first"])))
            phrase = sums["first"] if size == 2 else pc.binary_join_element_wise(sums["first"], sums["more"], " ")
            levels.append(pa.table({"lang": pa.repeat(lang, len(sums)), "phrase": phrase, "size": pa.array([size] * len(sums), pa.int32()), "n": sums["n_sum"]}))
        return pa.concat_tables(levels)

    edges = docs.mapInArrow(run, "group long, lang string, size long, edges binary")
    counted = edges.groupBy("group", "lang").applyInArrow(flow, "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _part(first: int | Column, number: int | Column) -> Column:
    """`number` words of phrase from the first-th on (from 1)."""
    return F.array_join(F.slice(F.split("phrase", " "), first, number), " ")


def collocations(docs: DataFrame, least: int = 30, inside: int = 80, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase occurs a times, `least` or more. Of the ways to cut it in two, that with the lowest score counts:
    2,000,000 a / (l + r), rounded down, where the parts occur l and r times (ties: the shorter first part). n: all
    words of the language. A phrase goes if a longer one that holds it occurs at least `inside` percent as often.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(word_counts(texts), "word-counts")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    totals = words.filter("size = 1").groupBy("lang").agg(F.sum("n").alias("words"))
    every = words.filter("size = 1").agg(F.sum("n")).first()[0] or 0
    common = [(r["lang"], r["phrase"]) for r in words.filter((F.col("size") == 2) & (F.col("n") >= COMMON * every)).collect()]
    phrases = stored(phrase_counts(texts, common, least, size // GROUP_BYTES + 1), "phrase-counts")

    within = [F.struct(_part(k, m).alias("phrase"), F.col("n").alias("holder")) for m in range(2, LONGEST) for k in range(1, LONGEST - m + 2)]
    held = phrases.filter("size > 2").select("lang", F.col("size").alias("of"), F.explode(F.array(*within)).alias("x")).select("lang", "of", "x.*")
    held = held.filter(F.size(F.split("phrase", " ")) < F.col("of")).groupBy("lang", "phrase").agg(F.max("holder").alias("holder"))
    free = phrases.join(held, ["lang", "phrase"], "left").filter(F.col("holder").isNull() | (100 * F.col("holder") < inside * F.col("n")))

    cuts = [F.when(F.col("size") > k, F.struct(F.lit(k).alias("k"), _part(1, k).alias("one"), _part(k + 1, LONGEST).alias("two"))) for k in range(1, LONGEST)]
    cut = free.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.array_compact(F.array(*cuts))).alias("x")).select("lang", "phrase", "a", "x.*")
    counts = words.filter((F.col("size") == 1) & (F.col("n") >= least)).unionByName(phrases)
    for part, count in (("one", "l"), ("two", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    wide = "decimal(38,0)"
    score = F.expr(f"cast(2000000 * cast(a as {wide}) div (cast(l as {wide}) + r) as long)")
    best = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
