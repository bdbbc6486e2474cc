"""Single stages of the corpus pipeline. All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def _numbered(first: int, count: int) -> list[str]:
    return [f"word{n}" for n in range(first, first + count)]


def test_copies_alike_to_80_percent_leave_one_document(spark):
    # 200 words have 196 runs of five; other words at the end change as many runs as there are words.
    texts = [_numbered(0, 200), _numbered(0, 180) + _numbered(900, 20), _numbered(0, 170) + _numbered(800, 30)]
    docs = spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate(texts)], "doc_id long, text string")
    # 176 of 216 runs are shared by the first two (0.81), 166 of 226 by the first and the last (0.73).
    assert sorted(row.doc_id for row in corpus_pipeline.one_of_each_group(spark, docs, "").collect()) == [0, 2]


def test_one_row_of_a_group_stays_whatever_its_ids(spark):
    copies = [" ".join(_numbered(first, 100) + [f"end{n}"]) for first in (0, 500, 700) for n in range(3)]
    ids = [7, 7, 8, None, None, None, None, 9, 9]
    docs = spark.createDataFrame([*zip(ids, copies), (7, copies[0]), (None, "alone")], "doc_id long, text string")
    kept = [(row.doc_id, row.text.split()[0]) for row in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [(7, "word0"), (9, "word700"), (None, "alone"), (None, "word500")]


def test_documents_stay_if_none_names_its_language(spark):
    rows = [(0, "plain words", None), (1, "12 + 3", None), (2, None, None), (3, "漢", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(row.doc_id for row in corpus_pipeline.known_language(spark, docs, "").collect()) == [0, 3]
