"""Corpus operators against brute force and exact round trips, on small rows with odd ones among them.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from marthouse.llm import chat, chunks, decontaminate, language, licenses, mixing, near_duplicates, near_vectors, quality, repeated_text
from marthouse.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, spans string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(n)]


def corpus() -> list[tuple]:
    """Copies, edited copies, shared passages, runs of one letter, short, empty and null texts, and a repeated row."""
    rng = random.Random(4)
    first, passage = words(rng, 120), " ".join(words(rng, 60))
    texts = [" ".join(first), " ".join(first), " ".join(first[:118] + ["x", "y"]).upper(), None, "", " \t\n", "one two", "One  two",
             "a" * 400, "b" * 150 + "a" * 300, "é" * 120 + passage, passage + " end", " ".join(words(rng, 40)) + " " + passage]
    for share in (0.01, 0.02, 0.03, 0.05, 0.1):
        texts += [" ".join(w if rng.random() > share else "new" for w in first) for _ in range(4)]
    rows = [(k, t, "en", f"s{k % 3}", len(t or ""), 0.5, "x") for k, t in enumerate(texts)]
    rng.shuffle(rows)
    return [*rows, rows[0], (None, " ".join(first), None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text: str | None) -> set:
    found = (text or "").encode().lower().split()
    return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_match_all_pairs(docs, none):
    sets = {r[0]: shingles(r[1]) for r in corpus() if r[0] is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates.near_duplicates(docs, 85).collect()
    assert len(found) == len(corpus())
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    assert near_duplicates.near_duplicates(none).count() == 0


def test_large_candidate_groups_are_split(spark, monkeypatch):
    rng = random.Random(1)
    base = words(rng, 200)
    rows = [(k, " ".join([f"w{k}", *base]), None, None, 0, 0.0, None) for k in range(60)]
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 10)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.component_id for r in found} == {0}


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, None), (200, 200)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found[k] == 0 for k in range(41)) and all(found[k] == 100 for k in range(100, 130))


def test_repeated_text_matches_a_set_of_windows(docs, none):
    texts = {r[0]: (r[1] or "").encode() for r in corpus() if r[0] is not None}
    seen, expected = set(), {}
    for i, data in sorted(texts.items()):
        gone = set()
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone |= set(range(k, k + 100))
            seen.add(data[k:k + 100])
        expected[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    cut = repeated_text.cut_ranges(docs.drop("spans"), repeated_text.repeated_ranges(docs)).collect()
    assert len(cut) == len(corpus())
    for r in cut:
        assert bytes(r["__kept"]) == (expected[r.doc_id] if r.doc_id is not None else r.text.encode())
    left = repeated_text.without_repeats(docs)
    assert left.columns == docs.columns
    assert all("�" not in (r.text or "") for r in left.collect())
    assert repeated_text.repeated_ranges(none).count() == 0


def test_repeated_text_leaves_an_id_with_two_texts_alone(spark):
    rows = [(1, "ab" * 100), (1, "cd" * 100), (2, "xy" * 100)]
    found = repeated_text.repeated_ranges(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.doc_id for r in found] == [2]


def test_repeated_chunks_find_shared_passages_only(docs, none):
    found = {r.doc_id: sum(s.end - s.start for s in r.spans) for r in chunks.repeated_chunks(docs).collect()}
    size = len(corpus()[0][1] or "")
    assert found[1] > 300 and found[11] > 150 and found[12] > 150 and 0 not in found and 6 not in found and size >= 0
    assert chunks.repeated_chunks(none).count() == 0


def test_copies_are_removed_whole_beside_any_texts(spark):
    rng = random.Random(8)
    texts = [" ".join(words(rng, n)) for n in range(15, 75)]
    others = [" ".join(words(rng, 30)) for _ in texts]
    copies = [t for pair in zip(rng.sample(texts, len(texts)), others) for t in pair]
    rows = list(enumerate(texts + copies))
    found = {r.doc_id: [tuple(s) for s in r.spans]
             for r in chunks.repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert found == {k: [(0, len(t.encode()))] for k, t in rows[len(texts):] if t in texts}


def test_vectors_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 16))
    rows = [(k, (centres[k % 6] + rng.standard_normal(16) * 0.12).tolist(), k % 2) for k in range(90)]
    rows += [(90, rows[0][1], 0), (91, [0.0] * 16, 0), (92, None, 0), (93, [float("nan")] * 16, 0), (94, rows[0][1], None),
             (95, [1.0, None], 0), (96, [1.0], 0), (97, [], 0)]
    linked = {}
    for i, a, x in rows[:91]:
        a = np.array(a, np.float32).astype(float)
        for j, b, y in rows[:91]:
            b = np.array(b, np.float32).astype(float)
            if i != j and x == y and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                linked.setdefault(i, set()).add(j)
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in near_vectors.near_vectors(df).collect()}
    assert len(found) == len(rows) and linked
    for i, *_ in rows:
        reach, todo = {i}, [i]
        while todo:
            new = linked.get(todo.pop(), set()) - reach
            reach |= new
            todo += new
        assert (found[i].n_links, found[i].component_id) == (len(linked.get(i, ())), min(reach))
    assert near_vectors.near_vectors(df.limit(0)).count() == 0


def test_chat_examples_come_back_unchanged(spark):
    marks = ["</s>", "[INST]", "<\\s>", "[\\\\/INST]", "<<SYS>>", "<</SYS>>", "[ROLE 41]", "<<s>", "plain\n", "$1\\", ""]
    rows = [(c, t, role, "".join(random.Random(c * 10 + t).choices(marks, k=6)))
            for c in range(8) for t, role in enumerate(["system", "user", "assistant", "tool é]", "assistant", "user"][:c + 1])]
    rows += [(50, 0, None, None), (50, None, "assistant", None), (51, 3, "assistant", "late"), (51, 3, "assistant", "late")]
    made = chat.examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in chat.contents(made).collect()}
    for c in {r[0] for r in rows}:
        turns = sorted((r for r in rows if r[0] == c), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        said = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)
        loss = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        got = found[c]
        assert (got.n_turns, got.turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (got.loss_chars, got.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert made.where("conv_id = 5 and loss_length > 0").count() <= 2
    assert chat.contents(chat.examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").limit(0))).count() == 0


def plain_distance(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def test_bit_parallel_distance_matches_the_table():
    rng = random.Random(9)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(2))
        assert decontaminate.edit_distance(item, text) == plain_distance(item, text)


def test_benchmark_items_are_found_despite_errors(spark, docs, none):
    item = " ".join(words(random.Random(2), 30))
    worse = item[:20] + "?" + item[21:60] + item[61:]
    rows = [(1, f"before {item.upper()} after"), (2, worse), (3, item[:len(item) // 2]), (4, None), (5, "")]
    items = spark.createDataFrame([(7, item), (8, ""), (9, None)], "item_id long, text string")
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.item_ids for r in decontaminate.benchmark_hits(texts, items).collect()} == {1: [7], 2: [7], 3: [], 4: [], 5: []}
    assert {r.doc_id for r in decontaminate.clean(texts, items).collect()} == {3, 4, 5}
    assert decontaminate.clean(docs, items.limit(0)).count() == docs.count() and decontaminate.clean(none, items).count() == 0


def test_benchmark_hits_are_the_same_in_any_number_of_blocks(spark, monkeypatch):
    passages = [" ".join(words(random.Random(k), 12)) for k in range(30)]
    items = spark.createDataFrame([*enumerate(passages), (30, "and"), (31, passages[0])], "item_id long, text string")
    rows = [(1, passages[3]), (1, passages[4]), (None, passages[5] + " " + passages[0]), (2, "sand band"), (3, "(AND)"), (4, "x")]
    texts = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, item_ids string")
    want = [(None, [0, 5, 31]), (1, [3]), (1, [4]), (2, []), (3, [30]), (4, [])]
    for size in (20_000, 7):
        monkeypatch.setattr(decontaminate, "BLOCK_ITEMS", size)
        found = [(r.doc_id, r.item_ids) for r in decontaminate.benchmark_hits(texts, items).collect()]
        assert sorted(found, key=lambda r: (r[0] or 0, r[1])) == want
        assert {r.doc_id for r in decontaminate.clean(texts, items).collect()} == {2, 4}


def test_scores_do_not_depend_on_the_texts_beside_a_text(spark):
    rng = random.Random(6)
    texts = [" ".join(words(rng, rng.randint(0, 200))) for _ in range(60)] + ["a" * n for n in (252, 253, 255, 256, 257, 512)]
    model = quality.QualityModel(quality.ByteCnn(2), np.array([0.1, 1.0, 0.5, -0.5]))
    alone = [model.scores(pa.array([t]))[0] for t in texts]
    order = rng.sample(range(len(texts)), len(texts))
    assert np.allclose(model.scores(pa.array([texts[k] for k in order])), [alone[k] for k in order], atol=1e-6)


def test_bands_follow_the_threshold():
    assert [near_duplicates.band_rows(p) for p in (80, 85, 95)] == [5, 6, 10]


def test_mixture_keeps_every_source_within_one_block(spark, none):
    rows = [(k, "t", None, None if k % 10 == 0 else "ab"[k % 7 == 0], 1, 0.0, "x") for k in range(600)]
    weights = {"a": 0.5, "b": 0.3, "": 0.2}
    found = mixing.mixed(spark.createDataFrame(rows, DOCS), weights).orderBy("mix_position").collect()
    assert [r.mix_position for r in found] == list(range(len(found)))
    assert {r.doc_id for r in found if r.mix_epoch == 0} == set(range(600))
    seen = dict.fromkeys(weights, 0)
    for k, r in enumerate(found, 1):
        seen[r.source or ""] += 1
        if k % mixing.BLOCK == 0:
            assert all(abs(n - weights[s] * k) < mixing.BLOCK for s, n in seen.items())
    assert mixing.mixed(none).count() == 0


def test_licences_by_notice(spark, none):
    long = licenses.NOTICES["MIT text"]
    rows = [(1, "Intro. released under the MIT license!"), (2, long.upper()), (3, "under the MIT tree"), (4, None), (5, ""),
            (6, "x y z " * 50 + long.replace("sublicense", "lend") + " tail" * 30)]
    found = {r.doc_id: r.licences for r in licenses.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: ["MIT text"], 3: [], 4: [], 5: [], 6: ["MIT text"]}
    assert licenses.licence_notices(none).count() == 0


def test_every_wording_names_its_own_licence(spark):
    notices = [(name, t) for name, texts in licenses.NOTICES.items() for t in ([texts] if isinstance(texts, str) else texts)]
    usual = [("MIT", "Licensed under the MIT License"), ("MIT", "SPDX-License-Identifier: MIT"), ("ISC", "under the ISC licence"),
             ("GPL-2.0", "licensed under the GNU General Public License, version 2"), ("MPL-2.0", "Licensed under the MPL 2.0"),
             ("GPL-2.0 header", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
                 General Public License as published by the Free Software Foundation; either version 2 of the License"""),
             ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.")]
    rows = list(enumerate(notices + usual))
    texts = spark.createDataFrame([(k, f"Some words. {t}, and more") for k, (_, t) in rows], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licenses.licence_notices(texts).collect()}
    both = {"Apache-2.0 header": ["Apache-2.0", "Apache-2.0 header"]}
    assert found == {k: both.get(name, [name]) for k, (name, _) in rows}


def test_models_on_held_out_documents(spark, data_root):
    small_dir = f"{data_root}/sf0.01"
    langs = language.languages_job(spark, small_dir).join(spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id")
    assert langs.where("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.95
    marks = quality.quality_job(spark, small_dir).join(spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id")
    assert marks.where("held_out").selectExpr("avg(int(quality = predicted))").first()[0] > 0.9


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language.ByteCnn, "fit", lambda *_: None)  # only the drawn languages matter here
    rows = [(k, f"some words {k}", "fi" if k in (700, 1400) else "en") for k in range(2000)]
    assert language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 20)[1] == ["en", "fi"]


def test_models_take_odd_and_empty_tables(docs, none):
    model, names = language.train(docs.where("lang = 'en'"))
    found = language.identify(docs, model, names, docs.doc_id, docs.score).collect()
    assert len(found) == len(corpus()) and {r.lang_pred for r in found if r.doc_id in (3, 4, 5)} == {"und"}
    assert {r.lang_pred for r in language.identify(docs, *language.train(none), docs.doc_id).collect()} == {"und"}
    blank = quality.train(none, none.selectExpr("doc_id", "1 as quality"))
    assert {r.score for r in quality.score(docs, blank, docs.doc_id).collect()} == {0.5}
    assert quality.accepted(none, blank).columns == none.columns


def test_stages_keep_columns_and_clean_documents(spark, small_dir):
    given = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs = given
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.written(stage(spark, docs, small_dir), name)
        assert kept.columns == given.columns and kept.count() > 0.7 * docs.count()
        docs = kept
    assert set(given.columns) < set(corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).columns)


def test_crowded_passages_are_dealt_by_window(spark, docs, monkeypatch):
    rng = random.Random(8)
    passage = " ".join(words(rng, 50))
    rows = [(k, f"{' '.join(words(rng, 30))} {'ab'[k % 2]} {passage} {' '.join(words(rng, 30))}") for k in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    plain = [sorted(repeated_text.repeated_ranges(x).collect()) for x in (texts, docs)]
    monkeypatch.setattr(repeated_text, "CROWDED_BYTES", 500)
    monkeypatch.setattr(repeated_text, "SPREAD_ROWS", 7)
    assert [sorted(repeated_text.repeated_ranges(x).collect()) for x in (texts, docs)] == plain
    assert len(plain[0]) == 299


def test_sorting_neighbourhoods_takes_little_memory():
    rng = np.random.default_rng(3)
    passages = rng.integers(97, 123, (3000, 900), np.uint8)
    parts = [passages[k // 2, k % 2:].tobytes() for k in range(6000)]
    numbers = np.arange(6000)
    rows = pa.RecordBatch.from_arrays([pa.array(numbers // 2), pa.array(numbers), pa.array(numbers * 0), pa.array(parts, pa.binary())],
                                      names=["h", "doc_id", "first", "part"])
    tracemalloc.start()
    found = pa.Table.from_batches(repeated_text._sort_blocks(100)(iter([rows])))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.sort_by("doc_id").to_pydict() == {"doc_id": list(range(1, 6000, 2)), "start": [0] * 3000, "end": [899] * 3000}
    assert most < 130e6
