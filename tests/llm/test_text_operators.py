"""The text operators against brute force, exact round trips and held-out labels. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tierlake.llm import chat, fingerprints, language, licenses, near_duplicates, packing, quality_rules, repeats
from tierlake.llm.components import connected_components
from tierlake.llm.encoders import load_encoder, tokenizer_file
from tierlake.llm.sentence_pieces import PieceTransducer, encode_pieces
from tierlake.llm.token_counts import count_tokens

WORDS = "river stone amber candle forest window yellow market garden thunder paper silver".split()


def _text(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randint(0, 99)) for _ in range(count))


def _docs(spark, texts, extra=True):
    """Documents with these texts; the further columns have names that operators also use."""
    rows = [(n, text, "x", 1) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, node int")
    return docs if extra else docs.select("doc_id", "text")


ODD = [None, "", " \n\t ", "é", "one two", "İ ſ １", "a" * 30_000, _text(1, 3000), _text(2, 60), _text(2, 60)]


def test_token_counts_equal_the_library_and_come_from_the_cache(spark, tmp_path):
    from tokenizers import Tokenizer
    content = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(content.decode())
    texts = ODD + ["x <|ENDOFTEXT|> y", "a<|endoftext|>b.", "Don't!  é., ..", "İ.,"]
    expected = [len(library.encode(text or "", add_special_tokens=False).ids) for text in texts]
    for _ in range(2):
        found = count_tokens(_docs(spark, texts), str(tmp_path / "cache"), content, drops_blanks=True)
        assert [row.n_tokens for row in found.orderBy("doc_id").collect()] == expected
    stored = spark.read.parquet(str(tmp_path / "cache" / "*"))
    assert stored.count() == stored.select("digest").distinct().count()


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    import sentencepiece
    content = tokenizer_file("piece_bpe_32k.model")
    library, own, draw = sentencepiece.SentencePieceProcessor(model_proto=content), PieceTransducer(content), random.Random(4)
    letters = "aaeetthh   .,'10é漢か😀\n\t"
    texts = [text or "" for text in ODD] + ["".join(draw.choices(letters, k=draw.randint(1, 60))) for _ in range(2000)]
    for text in texts:
        ids = np.frombuffer(own.encode(text), "<i4").tolist()
        assert ids == library.encode(text) and own.decode(ids) == text
    assert encode_pieces(_docs(spark, ODD), content).where("round_trip").count() == len(ODD)


def test_packing_holds_every_token_once_and_meets_the_bound(spark):
    docs = _docs(spark, ODD + [_text(seed, seed) for seed in range(20, 90)])
    content = tokenizer_file("word_bpe_49k.json")
    rows = packing.pack_documents(docs, content, capacity=256, keep_ids=True).toPandas()
    encode, texts = load_encoder(content), {row.doc_id: row.text or "" for row in docs.collect()}
    for doc, pieces in rows.sort_values("piece").groupby("doc_id"):
        assert b"".join(pieces["ids"]) == encode(texts[doc]) + bytes(4)
        assert [zlib.crc32(ids) for ids in pieces["ids"]] == pieces["ids_crc32"].tolist()
    placed = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"]
    assert placed.sum().max() <= 256 and set(rows["doc_id"]) == set(texts)
    bound = packing.fewest_sequences(np.bincount(rows["length"], minlength=257), 256)
    assert bound <= rows["sequence_id"].nunique() <= bound + 1


def test_tokens_stay_out_of_the_packing_and_return_to_their_rows(spark, monkeypatch):
    packed, pack = [], packing._pack_partitions
    monkeypatch.setattr(packing, "_pack_partitions", lambda pieces, *rest: packed.append(pieces.columns) or pack(pieces, *rest))
    texts, content = [_text(3, 40), _text(3, 40), _text(4, 300), None], tokenizer_file("word_bpe_49k.json")
    docs = spark.createDataFrame([(doc, text) for doc in (1, 1, None) for text in texts], "doc_id long, text string")
    rows = packing.pack_documents(docs, content, capacity=256, keep_ids=True).collect()
    assert packed and not any("ids" in columns for columns in packed)
    stored = packing.tokenized_pieces(docs, content, 256, keep_ids=True)
    assert sorted(map(str, (row[:6] for row in rows))) == sorted(map(str, (row[:] for row in stored.collect())))


def test_packing_goes_on_while_exchanges_save_sequences(spark):
    lengths = np.random.default_rng(3).integers(30, 60, 1500).tolist()
    pieces = spark.createDataFrame([(n, 0, length, 0) for n, length in enumerate(lengths)],
                                   "doc_id long, piece int, length long, ids_crc32 long")
    rows = packing.pack_pieces(pieces, 100, per_partition=5).toPandas()
    assert sorted(rows["length"]) == sorted(lengths) and rows.groupby("sequence_id")["length"].sum().max() <= 100
    assert rows["sequence_id"].nunique() < 736  # what three exchanges reach


def test_repeated_passages_equal_brute_force(spark):
    shared = _text(7, 50)
    texts = ODD + [f"{_text(seed, 20)} {shared}\n{_text(seed + 50, 9)}" for seed in range(4)] + [f"{shared} {shared}"]
    words = [(text or "").split() for text in texts]
    windows = [tuple(own[at:at + 35]) for own in words for at in range(len(own) - 34)]
    twice = {window for window in windows if windows.count(window) > 1} if len(windows) < 5000 else set()
    for row in repeats.without_repeats(_docs(spark, texts)).collect():
        own = words[row.row.doc_id]
        gone = {at + n for at in range(len(own) - 34) if tuple(own[at:at + 35]) in twice for n in range(35)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert (row.row.text or "").split() == [word for at, word in enumerate(own) if at not in gone]
        assert row.row.node == 1


def test_tasks_hand_on_pieces_before_a_batch_ends(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", lambda docs, cut, schema: sent.append(cut))
    packing.tokenized_pieces(_docs(spark, []), tokenizer_file("word_bpe_49k.json"), 2048, keep_ids=True)
    texts = ["one two three " * 10_000] * 100
    batch = pa.RecordBatch.from_arrays([pa.array(range(100), pa.int64()), pa.array(texts)], names=["doc_id", "text"])
    made = list(sent[0](iter([batch])))
    assert max(part.nbytes for part in made) < 4 << 20
    assert sum(sum(part["length"].to_pylist()) for part in made) == 100 * 30_001


def test_first_of_each_leaves_distinct_values():
    values = np.random.default_rng(1).integers(0, 1 << 62, 1000).astype(np.uint64)
    ordered = np.sort(np.r_[values, values[:300]])
    assert np.array_equal(ordered[repeats.first_of_each(ordered)], np.unique(values))
    assert len(repeats.first_of_each(ordered[:0])) == 0


def test_near_duplicate_groups_equal_brute_force(spark):
    texts = list(ODD)
    for seed in range(12):
        own = _text(seed + 100, 80).split()
        for edits in range(5):
            own = list(own)
            own[(17 * edits + seed) % 80] = f"edit{seed}{edits}"
            texts.append(" ".join(own).upper() if edits == 3 else " ".join(own))
    sets = []
    for text in texts:
        own = (text or "").lower().split() if (text or "").isascii() else text.split()
        sets.append({tuple(own[at:at + 5]) for at in range(max(1, len(own) - 4))} if own else set())
    least = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    found = near_duplicates.near_duplicates(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [(row.n_shingles, row.component_id) for row in found] == [(len(own), to) for own, to in zip(sets, least)]


def test_pairs_of_blocks_cover_a_large_group():
    draw = np.random.default_rng(5)
    base = draw.integers(1, 1 << 62, 100).astype(np.uint64)
    sets = [np.unique(np.r_[base[:100 - n], draw.integers(1, 1 << 62, n).astype(np.uint64)]) for n in range(8)]
    assert {a for a, _ in near_duplicates.linked_sets(sets, 85, len(sets))} == set(range(1, 8))
    across = near_duplicates.linked_sets(sets, 85, 2)
    assert {a for a, _ in across} | {b for _, b in across} == set(range(8))


def test_components_of_paths_circles_and_repeated_links(spark):
    links = [(n, n + 1) for n in range(30)] + [(100, 101), (101, 102), (102, 100), (100, 101), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {n: 0 for n in range(31)} | {100: 100, 101: 100, 102: 100}


def test_licenses_count_all_places_of_phrases(spark):
    texts = ODD + ["CC BY-NC. cc by, cc  by", "GNU General Public License", "general public", "All Rights reserved",
                   "Licensed under the old Apache License, Version 2.0"]
    rows = {row.doc_id: row for row in licenses.license_scan(_docs(spark, texts)).collect()}
    assert len(rows) == len(texts)
    found = [(rows[n].n_base, rows[n].first_word, rows[n].last_word, rows[n].labels) for n in range(len(ODD), len(texts))]
    assert found == [(3, 0, 5, "cc-by"), (1, 1, 1, "gpl"), (0, None, None, ""), (1, 0, 0, "reserved"), (0, None, None, "apache")]


def test_fingerprints_are_equal_for_equal_texts_and_alike_for_edited_ones(spark):
    base = [_text(seed, 300) for seed in range(30)]
    edited = base[0].replace(base[0].split()[5], "other")
    docs = _docs(spark, base + [edited] + ODD)
    found = {row.key: row.fingerprint for row in fingerprints.fingerprints(docs, fingerprints.build_lexicon(docs)).collect()}
    assert len(found) == len({text or "" for text in base + [edited] + ODD})
    pairs = docs.where("doc_id in (0, 1, 30)").select("doc_id", fingerprints.text_key(F.col("text")).alias("key")).collect()
    own, other, near = (found[row.key] for row in sorted(pairs))
    score = spark.createDataFrame([(own, other, near)], "a string, b string, c string").select(
        fingerprints.likeness(F.col("a"), F.col("c")), fingerprints.likeness(F.col("a"), F.col("b")),
        fingerprints.likeness(F.col("a"), F.col("a"))).first()
    assert score[0] > score[1] and score[2] == 1.0


def test_a_text_with_many_copies_keeps_its_terms(spark):
    base = [_text(seed, 300) for seed in range(30)]
    edited = base[0].replace(base[0].split()[5], "other")
    docs = _docs(spark, base + [base[0]] * 20)
    texts = _docs(spark, [base[0], edited])
    found = {row.key: row.fingerprint for row in fingerprints.fingerprints(texts, fingerprints.build_lexicon(docs)).collect()}
    pair = spark.createDataFrame([tuple(found.values())], "a string, b string")
    assert len(found) == 2 and pair.select(fingerprints.likeness(F.col("a"), F.col("b"))).first()[0] > 0.5


def test_languages_and_quality_on_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    known = {row.doc_id: row.lang for row in docs.select("doc_id", "lang").collect()}
    rows = [row for row in language.document_languages(spark, root).collect() if row.held_out]
    assert np.mean([known[row.doc_id] == row.lang_pred for row in rows]) > 0.98
    judged = {row.doc_id: row.kept for row in quality_rules.document_quality(spark, root).collect()}
    labels = [row for row in spark.read.parquet(f"{root}/labels.parquet").collect() if row.quality is not None]
    assert np.mean([judged[row.doc_id] == bool(row.quality) for row in labels]) > 0.9


def test_a_short_text_is_judged_alike_alone_and_beside_others(spark):
    # Two made-up languages, one of the letter a and one of the letter b.
    rows = [(f"{letter * n} {letter * 2}", letter) for letter in "ab" for n in range(1, 40)]
    model = language.fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    for text in ("a", "b", "aa", "bb"):
        found = [language.detect_language(_docs(spark, texts).coalesce(1), model).where("row.doc_id = 0").first()
                 for texts in ([text], [text, "aa bb"])]
        assert [row.lang_pred for row in found] == [text[0]] * 2 and found[0].score == found[1].score


def test_language_and_quality_without_training_rows_or_letters(spark):
    docs = _docs(spark, ODD).withColumn("lang", F.lit(None).cast("string"))
    assert {row.lang_pred for row in language.detect_language(docs, language.fit_language_model(docs)).collect()} == {"und"}
    labels = spark.createDataFrame([], "doc_id long, quality long")
    rows = quality_rules.judge_quality(docs, labels).collect()
    assert len(rows) == len(ODD) and not any(row.kept for row in rows if row.n_words < 20)


def test_chat_masks_cover_exactly_the_assistant_texts(spark):
    from tokenizers import AddedToken, Tokenizer
    # Chat turns and control strings made up for the test.
    tricky = "<|end|><\\|turn|>\\ <|text|> <"
    rows = [(1, 1, "assistant", tricky), (1, 0, "user", tricky), (1, 2, "assistant", "\\|b é漢😀\n"), (2, 0, None, None),
            (None, None, "assistant", ""), (3, 0, "assistant", " a "), (3, 0, "assistant", " a ")]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    content = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(content.decode())
    library.add_special_tokens([AddedToken(mark, normalized=False) for mark in (chat.TURN, chat.TEXT, chat.END)])
    for text in [chat.render([{"role": "user", "text": text}])[0] for text in [*ODD, tricky, "  I'll pay 12\n\n x "]]:
        assert chat.ChatEncoder(content).encode(text)[0].tolist() == library.encode(text, add_special_tokens=False).ids
    formatted = chat.format_conversations(conversations, content)
    found = {row.conv_id: row for row in formatted.collect()}
    assert chat.parse(found[1].formatted) == [("user", tricky), ("assistant", tricky), ("assistant", "\\|b é漢😀\n")]
    sizes = {row.conv_id: (row.n_turns, row.loss_chars) for row in chat.conversation_digests(formatted, content).collect()}
    assert sizes == {1: (3, len(tricky) + 8), 2: (1, 0), None: (1, 0), 3: (2, 6)}


@pytest.mark.parametrize("operator", [
    lambda docs: near_duplicates.near_duplicates(docs), lambda docs: repeats.without_repeats(docs),
    lambda docs: licenses.license_scan(docs), lambda docs: packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")),
    lambda docs: fingerprints.fingerprints(docs, fingerprints.build_lexicon(docs)),
    lambda docs: encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))])
def test_no_documents_give_no_rows(spark, operator):
    assert operator(_docs(spark, [])).count() == 0


def test_long_texts_without_blanks_are_encoded(spark):
    import sentencepiece
    content = tokenizer_file("piece_bpe_32k.model")
    library, draw = sentencepiece.SentencePieceProcessor(model_proto=content), random.Random(9)
    texts = ["".join(draw.choices(letters, k=100_000)) for letters in ("漢字仮名交文章長", "สวัสดีครับ", "😀😎a")]
    for text, row in zip(texts, encode_pieces(_docs(spark, texts), content).orderBy("doc_id").collect()):
        assert row.ids == library.encode(text) and row.round_trip


def test_tasks_do_not_need_the_package(tmp_path):
    """Python workers that can't import the package still encode; the texts are made up."""
    import subprocess
    import sys
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    script = f"""
import sys
sys.path.insert(0, {root!r})
from tierlake.session import build_session
from tierlake.llm import chat, sentence_pieces, near_duplicates, quality_rules
from tierlake.llm.encoders import tokenizer_file
spark = build_session("local[2]", shuffle_partitions=2)
docs = spark.createDataFrame([(1, "one two three four five six"), (2, "seven")], "doc_id long, text string")
assert sentence_pieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).where("round_trip").count() == 2
turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "ho")], "conv_id long, turn long, role string, text string")
content = tokenizer_file("byte_bpe_50k.json")
assert chat.conversation_digests(chat.format_conversations(turns, content), content).first().loss_chars == 2
assert near_duplicates.near_duplicates(docs.union(docs.selectExpr("doc_id + 2", "text || ' '"))).count() == 4
labels = docs.selectExpr("doc_id", "doc_id % 2 as quality")
assert quality_rules.judge_quality(docs, labels).count() == 2
"""
    environment = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=environment, check=True, timeout=300)
