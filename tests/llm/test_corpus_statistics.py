"""Phrases, manifests and nearest neighbours against brute force. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierlake.llm import manifest, neighbours, phrases

LOWER = {code: code + 32 for code in range(65, 91)}


# ------------------------------------------------------------- phrases
def _phrases(rows, least, longest=5, best=2000):
    counts, words = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            for size in range(1, longest + 1):
                for at in range(len(own) - size + 1):
                    counts[lang, tuple(own[at:at + size])] += 1
    found = {key: count for key, count in counts.items() if count >= least and len(key[1]) > 1}
    inside = {(lang, phrase[a:b]) for (lang, phrase), count in found.items()
              for a in range(len(phrase)) for b in range(a + 2, len(phrase) + 1)
              if b - a < len(phrase) and count >= counts[lang, phrase[a:b]]}
    ranked = defaultdict(list)
    for (lang, phrase), count in found.items():
        if (lang, phrase) not in inside:
            cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((1000 * count * words[lang] // (left * right), k) for k, (left, right) in enumerate(cuts))
            ranked[lang].append((-score, -count, " ".join(phrase).encode(), *cuts[k]))
    return sorted((lang, rank, phrase.decode(), -count, left, right, words[lang], -score) for lang in ranked
                  for rank, (score, count, phrase, left, right) in enumerate(sorted(ranked[lang])[:best], 1))


def test_phrases_equal_a_count_of_all_phrases(spark):
    draw = random.Random(5)
    vocabulary = ["New", "york", "new", "City", "of", "the", "é", "İ", "\x00x", "漢字", "a"]
    texts = ["".join(draw.choice(vocabulary) + draw.choices([" ", "\t ", ", ", "\n", "."], [12, 1, 1, 1, 1])[0]
                     for _ in range(draw.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " \t", "...", "one", "x " * 20_000, *["again and again and again"] * 9]
    rows = [(text, draw.choice(["en", "de", None, ""]), "extra", n) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "text string, lang string, phrase string, count int")
    for least, best in ((5, 2000), (2, 7)):
        found = sorted(tuple(row) for row in phrases.collocations(docs, least, best=best).collect())
        assert found == _phrases([row[:2] for row in rows], least, best=best) and found


def test_phrases_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_dense_and_sparse_tiles_count_alike(monkeypatch):
    draw = np.random.default_rng(1)
    left, right = draw.integers(-1, 3000, (2, 50_000)) // draw.integers(1, 900, (2, 50_000))
    keys = left * 10_000 + right
    expected = Counter(keys.tolist())
    for cells_per_pair in (0, 1 << 9, 1 << 40):
        monkeypatch.setattr(phrases, "_SPARSE", cells_per_pair)
        places, counts = phrases.count_pairs(left, right, keys)
        assert dict(zip(keys[places].tolist(), counts.tolist())) == expected and len(places) == len(expected)


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(10 ** 14 + 7, 10 ** 17 + 3, 10 ** 15 + 1, 10 ** 14 + 9), (100, 100, 100, 100)]
    found = spark.createDataFrame(rows, "a long, n long, l long, r long").selectExpr(
        "a", "n", "l", "r", f"{phrases.cut_score('a', 'n', 'l', 'r')} as score").collect()
    assert all(row.score == 1000 * row.a * row.n // (row.l * row.r) for row in found)


# ------------------------------------------------------------ manifest
def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_sha("".join(nodes[at:at + 8])) for at in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("levels, slice_rows", [(5, 1_000_000), (1, 40), (2, 100)])
def test_every_leaf_leads_to_the_root(spark, monkeypatch, levels, slice_rows):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "_SORTED_ROWS", slice_rows)
    sizes = {None: 1, "": 8, "b": 9, "a": 577, "é": 65, "c": 64}
    rows = [(part, n, _sha(f"{part} {n // 2}"), "extra") for part, size in sizes.items() for n in range(size)]
    rows += [("b", 3, _sha("b 1"), "repeated")] * 2 + [("b", None, _sha("no id"), None)]
    random.Random(2).shuffle(rows)
    found = manifest.build_manifest(spark.createDataFrame(rows, "part string, id long, digest string, place string"
                                                          .replace("place", "other")))
    found = found.withColumn("reached", manifest.folded(F.col("digest"), F.col("witness"))).withColumn(
        "forged", manifest.folded(F.sha2("digest", 256), F.col("witness"))).collect()
    subroots = {part: _root([row[2] for row in sorted((row for row in rows if row[0] == part),
                                                      key=lambda row: (row[1] is not None, row[1] or 0, row[2]))]) for part in sizes}
    root = _root([subroots[part] for part in sorted(sizes, key=lambda part: (part is not None, (part or "").encode()))])
    assert len(found) == len(rows)
    assert all(row.subroot == subroots[row.part] and row.root == root == row.reached != row.forged for row in found)


def test_manifests_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([("x", 1, _sha("one"))], "part string, id long, digest string")
    row, = manifest.build_manifest(one).collect()
    assert row.root == row.subroot == row.digest and row.witness == []
    assert manifest.build_manifest(one.where("false")).count() == 0


def test_leaf_digests_tell_nulls_from_texts(spark):
    row, = spark.createDataFrame([(12, None, "-", "é")], "a int, b string, c string, d string").select(
        manifest.leaf_digest(*map(F.col, "abcd")).alias("leaf")).collect()
    assert row.leaf == _sha("2:12-1:-2:é")


# ---------------------------------------------------------- neighbours
def _nearest(vectors, query, k):
    ranked = sorted((-float(np.dot(np.float64(vector), np.float64(vectors[query]))), n)
                    for n, vector in vectors.items() if n != query)
    return [n for _, n in ranked[:k]]


def test_neighbours_are_found_among_clustered_vectors_of_all_lengths(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    vectors = {n: ((centres[n % 40] + 0.2 * draw.normal(size=16)) * draw.uniform(0.8, 1.2)).tolist() for n in range(6000)}
    rows = spark.createDataFrame([(n, vector, 1.0) for n, vector in vectors.items()], "id long, vector array<double>, score double")
    found = neighbours.nearest_neighbours(rows, rows.where("id % 100 = 0"), k=10, cell_rows=100).toPandas()
    hits = sum(len(set(own["id"]) & set(_nearest(vectors, query, 10))) for query, own in found.groupby("query_id"))
    assert hits >= 0.9 * 600 and len(found) == 600
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and own["score"].is_monotonic_decreasing
        assert np.allclose(own["score"], [np.dot(vectors[n], vectors[query]) for n in own["id"]], rtol=1e-12)


def test_clustered_queries_visit_few_cells():
    draw = np.random.default_rng(4)
    chances = draw.dirichlet([0.3] * 4, size=12)
    cells = neighbours.cells_by_chance(chances, 0.8)
    every = {}
    for cell in range(4 ** 6):  # the first six directions are enough to list all cells
        every[cell] = np.prod([chances[place, cell >> 2 * place & 3] for place in range(6)])
    few = neighbours.cells_by_chance(chances[:6], 0.8)
    ranked = sorted(every, key=lambda cell: (-every[cell], cell))
    assert few.tolist() == ranked[:len(few)] and sum(every[c] for c in few[:-1]) < 0.8 <= sum(every[c] for c in few)
    assert len(cells) < 4 ** 12 / 100


def test_ties_odd_vectors_and_few_candidates(spark):
    rows = [(n, [1.0, 0.0]) for n in range(5)] + [(10, [0.0, 0.0]), (11, None), (12, [None, 1.0]), (13, [float("nan"), 1.0]),
                                                  (14, [float("inf"), 1.0]), (15, [1.0, 2.0, 3.0]), (16, []), (None, [1.0, 1.0]),
                                                  (17, [-1.0, 0.0]), (3, [1.0, 0.0])]
    rows = spark.createDataFrame(rows, "id long, vector array<float>")
    found = defaultdict(list)
    for row in neighbours.nearest_neighbours(rows, rows, k=20).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.id)
    assert found == {n: [m for m in (0, 1, 2, 3, 4, 17) if m != n] for n in (0, 1, 2, 3, 4, 17)}
    assert neighbours.nearest_neighbours(rows.where("false"), rows).count() == 0


def test_many_equal_vectors_are_cut_into_slices(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_SLICE_ROWS", 50)
    rows = spark.range(700).selectExpr("id", "array(1D, 2D, if(id < 650, 0D, id)) as vector")
    found = neighbours.nearest_neighbours(rows, rows.where("id < 300"), k=3, cell_rows=100)
    assert {row.best for row in found.groupBy("query_id").agg(F.count("*").alias("best")).collect()} == {3}
