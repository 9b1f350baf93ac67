"""Delete passages that earlier documents already hold, found by winnowing over the hashes of their lines.

Lines are cut at sentence ends. From each piece on, the fewest pieces that have PASSAGE_WORDS words or more make a
window, and so do the fewest that end with it. A window's fingerprint is its smallest piece hash. Neighbouring windows
mostly share theirs, so few are selected, and yet two copies of a passage always have the same ones. The places of
fingerprints are joined, and only windows around one that stands in several places are looked at further.

From such a place a match is extended both ways, window by window: each goes if all its pieces stand in the
same order somewhere earlier. What goes in all is every repeated run of PASSAGE_WORDS words or more in its whole length, wherever
its parts first stood. Texts are never compared in pairs.

Documents count in the order of doc_id (nulls first); rows with the same id and text count as one
document and are treated alike. A piece only goes if an equal one stands earlier, so the first copy of
every piece stays. Pieces are compared without the white space around them, and words are counted by
their spaces. Blank lines match nothing; they go if they lie within a deleted run.
Where a passage starts or ends inside a sentence, its part of that sentence stays and does not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geofuse.llm.frames import stored

PASSAGE_WORDS = 50
#: Low bits of a piece's mark that hold its place in the text, counted in words; the others are of its hash.
PLACE_BITS = 24
#: Before the white space that follows a sentence.
SENTENCE_END = r"""(?= )(?<=[.!?]["'”’)]?)"""


def _place(line: Column, nth: Column) -> Column:
    """Where a piece stands in its text, as a number that grows from piece to piece."""
    return F.shiftleft(line.cast("long"), 32) + nth


def _piece(text: Column, place: Column) -> Column:
    words = F.length(text) - F.length(F.replace(text, F.lit(" "))) + 1
    return F.struct(place.alias("place"), F.xxhash64(text).alias("h"), words.alias("words"))


def _windows(docs: DataFrame) -> DataFrame:
    """(_doc, g, first, last, low): hash, places and fingerprint of each window, which also tells its place."""
    cut = F.transform(F.split("text", "\n"), lambda x, i: F.transform(F.split(x, SENTENCE_END), lambda s, k: _piece(F.trim(s), _place(i, k))))
    pieces = F.filter(F.flatten(cut), lambda x: x["h"] != F.xxhash64(F.lit("")))
    whole = docs.select("_doc", pieces.alias("pieces")).dropDuplicates(["_doc"])

    of_doc = Window.partitionBy("_doc")
    each = whole.select("_doc", F.explode("pieces").alias("x")).select("_doc", "x.*")
    each = each.withColumn("end", F.sum("words").over(of_doc.orderBy("place"))).withColumn("start", F.col("end") - F.col("words"))
    each = each.withColumn("mark", F.col("h").bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(F.col("end").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))))
    ahead = of_doc.orderBy("start").rangeBetween(0, PASSAGE_WORDS - 1)
    behind = of_doc.orderBy("end").rangeBetween(1 - PASSAGE_WORDS, 0)

    def window(over, enough: Column) -> Column:
        made = F.struct(F.xxhash64(F.collect_list("h").over(over)).alias("g"), F.min("place").over(over).alias("first"), F.max("place").over(over).alias("last"), F.min("mark").over(over).alias("low"))
        return F.when(enough, made)

    from_here = window(ahead, F.sum("words").over(ahead) >= PASSAGE_WORDS)
    # One that is long enough without its last piece; the others are among those from their first piece on.
    to_here = window(behind, F.sum("words").over(behind) - F.col("words") >= PASSAGE_WORDS)
    both = each.select("_doc", F.array(from_here, to_here).alias("both"))
    return both.select("_doc", F.explode(F.array_compact("both")).alias("x")).select("_doc", "x.*")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(_doc, _runs): the runs of pieces (places of the first and last) to delete, for documents that have any.

    docs: _doc, a struct without null that orders the documents, and text.
    """
    windows = stored(_windows(docs), "windows")
    at, fingerprint = F.xxhash64("_doc", "low"), F.shiftright("low", PLACE_BITS).alias("fingerprint")
    selected = windows.groupBy(fingerprint).agg(F.min(at).alias("one"), F.max(at).alias("other"))
    often = stored(selected.filter("one <> other").select("fingerprint"), "repeated-fingerprints")
    again = stored(windows.select("*", fingerprint).join(often, "fingerprint", "left_semi").select("_doc", "g", "first", "last"), "repeated-places")
    place = F.struct("_doc", "first")
    firsts = stored(again.groupBy("g").agg(F.min(place).alias("earliest")), "first-places")
    later = again.join(firsts, "g").filter(place > F.col("earliest")).select("_doc", "first", "last")

    in_order = Window.partitionBy("_doc").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = later.withColumn("apart", F.when(F.col("first") <= reached, 0).otherwise(1))
    runs = apart.withColumn("run", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("_doc", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return runs.groupBy("_doc").agg(F.collect_list(F.struct("first", "last")).alias("_runs"))


def _left() -> Column:
    """The lines of column text without the pieces that lie in `_runs`; null for a line of which none is left."""
    lines = F.split("text", "\n")
    kept = F.transform(
        lines, lambda x, i: F.filter(F.split(x, SENTENCE_END), lambda s, k: ~F.exists("_runs", lambda r: _place(i, k).between(r["first"], r["last"])))
    )

    def joined(line: Column, pieces: Column) -> Column:
        text = F.array_join(pieces, "")
        return F.when(F.size(pieces) > 0, F.when(line.startswith(" "), text).otherwise(F.ltrim(text)))

    return F.zip_with(lines, kept, joined)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """docs with text without its repeated runs, and removed_lines, how many lines went or lost sentences (0: text is as it was).

    Null texts stay null. A column removed_lines that docs has already is replaced.
    """
    doc = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64("text").alias("text"))
    keyed = docs.drop("removed_lines").withColumn("_doc", doc)
    runs = repeated_runs(keyed.select("_doc", "text").filter("text is not null"))
    found = keyed.join(runs, "_doc", "left").withColumn("_left", F.when(F.col("_runs").isNotNull(), _left()))
    changed = F.filter(F.zip_with(F.split("text", "\n"), "_left", lambda a, b: a.eqNullSafe(b)), lambda same: ~same)
    removed = F.when(F.col("_runs").isNull(), 0).otherwise(F.size(changed))
    text = F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.array_join("_left", "\n"))
    return found.withColumns({"removed_lines": removed, "text": text}).drop("_doc", "_runs", "_left")
