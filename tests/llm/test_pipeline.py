"""Each stage of the corpus pipeline on a few documents, and all stages together."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up prose with repeated ids, copies, a shared passage, and texts with invented insults."""
    pick, folder = random.Random(5), str(tmp_path_factory.mktemp("corpus"))

    def text(number):
        return " ".join(f"{pick.choice('bdfgkl')}{pick.choice('aeiou')}{pick.randrange(3000)}" for _ in range(number))

    def insulted(t):
        words = t.split()
        return " ".join(w if n % 9 else f"zorgl{pick.choice('xyzw')}{pick.randrange(50)}!" for n, w in enumerate(words))

    rows = [(n, text(80)) for n in range(400)]
    toxic = {n for n in range(400) if n % 4 == 1}
    rows = [(n, insulted(t) if n in toxic else t) for n, t in rows]
    shared, copied = text(60), rows[0][1]
    rows += [(500, f"{shared}\n{text(50)}"), (501, f"{text(50)}\n{shared}"), (600, copied), (600, text(70)), (None, None), (601, ""), (2, rows[2][1])]
    docs = spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(n, int(n in toxic)) for n in range(0, 400)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, docs, toxic, shared


def test_toxic_documents_go(spark, corpus):
    folder, docs, toxic, _ = corpus
    left = corpus_pipeline.drop_toxic(spark, docs, folder)
    ids = [r.doc_id for r in left.collect()]
    assert left.columns == docs.columns and len(toxic & set(ids)) < 3 and len(set(range(400)) - toxic - set(ids)) < 6


def test_later_passages_go(spark, corpus):
    folder, docs, _, shared = corpus
    left = {r.doc_id: r for r in corpus_pipeline.drop_repeated_passages(spark, docs.filter("doc_id in (500, 501)"), folder).collect()}
    assert shared in left[500].text and shared not in left[501].text and left[501].n_chars == len(left[501].text)


def test_one_row_of_each_group_stays(spark, corpus):
    folder, docs, *_ = corpus
    left = corpus_pipeline.drop_near_duplicates(spark, docs.filter("doc_id is null or doc_id in (0, 2, 3, 600, 601)"), folder)
    rows = sorted(((r.doc_id, r.text) for r in left.collect()), key=str)
    whole = {(r.doc_id, r.text) for r in docs.collect()}
    # Of the two rows 600 one is a copy of 0; 601 is as empty as the row without an id.
    assert [i for i, _ in rows] == [0, 2, 3, 600, None] and set(rows) <= whole


def test_all_stages_together(spark, corpus):
    folder, docs, toxic, _ = corpus
    packed = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in packed}
    assert len(set(range(400)) - toxic - ids) < 6 and len(toxic & ids) < 3 and {500, 501, 600} <= ids
    assert all(0 < r.length <= 2048 and r.offset + r.length <= 2048 for r in packed)
