"""The corpus operators against brute force, exact round trips and odd rows.

All texts are made up for these tests.
"""

import random
import re
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gavel.llm import (
    components,
    encoder,
    jaccard,
    leaks,
    licenses,
    neighbours,
    packing,
    quality,
    suffixes,
    tables,
    toxicity,
    warc,
    wavelet,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, place int"
WORDS = [a + b for a in "ba ke li mo nu so ta vi".split() for b in "ran del fis gon hut jep".split()]


def prose(n: int, seed: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def table(spark, texts: dict):
    rows = [(i, t, "en", None, len(t or ""), None, 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def corpus() -> dict:
    """Documents with copies, near copies, a shared passage, and nothing at all."""
    texts = {i: " ".join(prose(120 + i, i)) for i in range(12)}
    texts |= {20: texts[3], 21: texts[3].upper(), 22: texts[3] + " end", 23: None, 24: "", 25: " \n\t", 26: "one two"}
    texts |= {27: "one two", 28: "word " * 3000}
    passage = " ".join(prose(60, 99))
    texts |= {i: " ".join(prose(150, i)) + " " + passage + " " + " ".join(prose(150, i + 50)) for i in (30, 31)}
    near = texts[5].split()
    for i in range(40, 60):
        near[i] = "changed"
        texts[i] = " ".join(near)
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, corpus())


@pytest.fixture(scope="module")
def nothing(spark):
    return table(spark, {})


def shingles(text) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_written_hands_long_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield batch.assign(text=str(batch["text"].str.len().sum()))

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('word ', 2000) AS text")
    found = tables.written(texts.mapInPandas(sizes, "text string"), "test-batches").distinct()
    assert max(int(r.text) for r in found.collect()) < 2 * tables.BATCH_BYTES
    assert spark.conf.get(setting) == before


def test_similar_groups_equal_brute_force(docs):
    sets = {i: shingles(t) for i, t in corpus().items()}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and root[a] > root[b]:
                    root[a], changed = root[b], True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert {r.doc_id for r in jaccard.without_similar(docs).collect()} == {i for i in sets if root[i] == i}


def test_components_of_few_edges_take_few_tasks(spark):
    rng = random.Random(4)
    stars = [(rng.randrange(c * 50, c * 50 + 50), c * 50 + 25) for c in range(20) for _ in range(60)]
    edges = [*stars, *[(2000 + i, 2001 + i) for i in range(30)], (7, None), (None, 8), (3000, 3000)]
    root = {x: x for e in edges for x in e if x is not None}
    for _ in root:
        for a, b in edges:
            if a is not None and b is not None:
                root[a] = root[b] = min(root[a], root[b])
    edges = tables.written(spark.createDataFrame(edges, "a long, b long"), "edges")
    usual = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for key, value in zip(usual, ("60", "false")):
            spark.conf.set(key, value)
        spark.sparkContext.setJobGroup("few-edges", "components of few edges")
        found = {r.node: r.root for r in components.components(edges).collect()}
        status = spark.sparkContext.statusTracker()
        stages = {s for job in status.getJobIdsForGroup("few-edges") for s in status.getJobInfo(job).stageIds}
        tasks = sum(info.numCompletedTasks for info in map(status.getStageInfo, stages) if info)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for key, value in usual.items():
            spark.conf.set(key, value)
    assert found == {x: r for x, r in root.items() if r != x}
    assert tasks < 40 * 60


def test_shared_passages_cover_every_common_run(docs):
    runs: dict = {}
    for i, text in corpus().items():
        words = (text or "").lower().split()
        for at in range(len(words) - 49):
            runs.setdefault(tuple(words[at : at + 50]), set()).add((i, at))
    want: dict = {}
    for places in runs.values():
        if len({i for i, _ in places}) > 1:
            for i, at in places:
                want.setdefault(i, set()).update(range(at, at + 50))
    got: dict = {}
    for r in suffixes.shared_passages(docs).where("NOT copied").collect():
        got.setdefault(r.doc_id, set()).update(range(r.first_word, r.first_word + r.n_words))
    assert got.keys() == want.keys()
    assert all(want[i] <= got[i] for i in want)


def test_cutting_passages_leaves_one_copy(docs):
    left = {r.doc_id: r for r in suffixes.without_copied_passages(docs).collect()}
    texts = corpus()
    assert left[30].text == texts[30] and left[3].text == texts[3]
    assert 20 not in left and left[23].text is None and left[24].text == ""
    passage = " ".join(prose(60, 99))
    assert passage not in left[31].text and left[31].text.startswith(" ".join(prose(150, 31))[:500])
    assert left[31].n_chars == len(left[31].text)


def test_passages_are_cut_also_if_the_first_document_has_them_changed(spark):
    texts = {i: prose(100, 200 + i) for i in range(120)}
    passages = [prose(70, 500 + k) for k in range(30)]
    for k, passage in enumerate(passages):
        changed = passage[: 10 + k] + ["changed"] + passage[11 + k :]
        for i, part in enumerate((changed, passage, passage, passage[:30])):
            texts[k + 30 * i][50:50] = part
    left = suffixes.without_copied_passages(table(spark, {i: " ".join(t) for i, t in texts.items()})).collect()
    for passage in passages:
        assert sum(" ".join(passage) in r.text for r in left) <= 1
    whole = {r.doc_id: r.text for r in left}
    assert all(whole[i] == " ".join(texts[i]) for i in [*range(30), *range(90, 120)])


def test_longest_start_shared_with_a_smaller_document_equals_brute_force():
    rng = np.random.default_rng(4)
    for _ in range(50):
        codes = np.array(sorted(rng.integers(0, 2, (40, 8)).tolist()), dtype=np.uint8)
        docs = rng.integers(0, 12, 40)
        shared = np.concatenate(([0], suffixes._common(codes[1:], codes[:-1])))
        want = [max((suffixes._common(codes[i : i + 1], codes[j : j + 1])[0] for j in range(i) if docs[j] < docs[i]), default=0) for i in range(40)]
        assert suffixes._from_smaller(docs, shared).tolist() == want


def test_neighbours_equal_brute_force(spark):
    random.seed(5)
    rows = [(i, [random.gauss(0, 1) for _ in range(8)], "x") for i in range(60)]
    rows += [(60 + i, rows[7][1], "x") for i in range(15)]
    bad = [(90, None, "x"), (91, [0.0] * 8, "x"), (92, [float("nan")] * 8, "x"), (93, [None] * 8, "x"), (94, [], "x")]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, rank string")
    got = neighbours.nearest(vectors, vectors.where("vec_id % 7 = 0"), 5).collect()
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    want = []
    for q in ids[ids % 7 == 0]:
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        far[q] = np.inf
        want += [(int(q), k, int(ids[j]), float(far[j])) for k, j in enumerate(np.lexsort((ids, far))[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_archives_round_trip_in_any_split(spark, tmp_path):
    pages = {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: "x" * 50_000, 6: "\r\n\r\nWARC/1.1"}
    rows = spark.createDataFrame([(i, "http://a b/é", h, "x") for i, h in pages.items()], "page_id long, url string, html string, first string")
    archives = warc.write_warc(rows, str(tmp_path / "warc"))
    for split in (37, 1 << 20):
        got = {r.page_id: r for r in warc.read_warc(archives, str(tmp_path / "warc"), split).collect()}
        assert got.keys() == pages.keys()
        assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: 1, 3: None, 4: 3, 5: None, 6: None}
        assert all(r.payload_bytes == len((pages[i] or "").encode()) for i, r in got.items())
        assert all(bytes(r.payload).decode() == (pages[i] or "") for i, r in got.items() if r.refers_to is None)


def test_encoder_equals_the_tokenizer():
    coder = encoder.Encoder(encoder.vocabulary())
    odd = ["a  b", "a \n b", " a ", "\n\n x", "<|endoftext|> a", "it's  we'll 12 34a", "a\t b", "日本 語.", "x" * 3000, "  "]
    for text in odd + [t for t in corpus().values() if t]:
        assert coder.encode(text).tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids


def test_texts_encode_together_as_each_alone():
    coder, draw = encoder.Encoder(encoder.vocabulary()), random.Random(5)
    # made up for the test: letters, signs and white space in any order
    parts = [*"ab'sStvelmd  \n\n\t.,!12_", "'ll", "\r\n", "\x85", "\u00a0", "\u3000", "\u0301", "é", "日本", "²", "😀", "<|endoftext|>"]
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(5000)), ""]
    ids, lengths = coder.encode_all(texts)
    ends = lengths.cumsum()
    for text, start, end in zip(texts, ends - lengths, ends):
        assert ids[start:end].tolist() == coder.tokenizer.encode(text or "", add_special_tokens=False).ids
    assert len(ids) == ends[-1]


def test_a_word_is_encoded_once_whatever_surrounds_it():
    coder, seen = encoder.Encoder(encoder.vocabulary()), []
    model = coder.model
    coder.model = SimpleNamespace(tokenize=lambda piece: seen.append(piece) or model.tokenize(piece))
    coder.encode_all([f"one{a} two{b}\nthree" for a in ("", ",", ".", ";", "!") for b in ("", ",", ".", ")")])
    assert sorted(seen) == sorted(["one", "Ġtwo", "Ċ", "three", ",", ".", ";", "!", ")"])
    assert len(coder.known) == len(seen)


def test_wavelet_matrix_answers_like_the_sequence():
    tokens = np.random.default_rng(3).integers(0, 300, 5000).astype(np.uint32)
    matrix = wavelet.WaveletMatrix.of(tokens)
    assert (matrix.tokens() == tokens).all()
    assert all(matrix[i] == tokens[i] for i in range(0, 5000, 97))
    for token in (0, 5, 299, 511, 100_000):
        assert matrix.count(token) == (tokens == token).sum()
        assert matrix.occurrences(token) == np.flatnonzero(tokens == token).tolist()


@pytest.mark.parametrize("length", [0, 1, 65_536, 150_001])
def test_wavelet_matrix_of_any_length_unpacks(length):
    tokens = np.random.default_rng(length).integers(0, 70_000, length).astype(np.uint32)
    assert (wavelet.WaveletMatrix.of(tokens).tokens() == tokens).all()


def test_token_files_hold_every_document(docs, tmp_path):
    coder, at, want = encoder.Encoder(encoder.vocabulary()), 0, []
    for i, text in sorted(corpus().items()):
        ids = np.append(coder.encode(text), np.uint32(0)).astype("<u4")
        want.append((i, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    folder = str(tmp_path / "tokens")
    assert sorted(map(tuple, wavelet.token_index(wavelet.write_tokens(docs, folder), folder).collect())) == want


def test_packing_holds_every_token_once(docs):
    coder, held = encoder.Encoder(encoder.vocabulary()), {}
    for row in packing.packed_sequences(docs, (64, 256, 512)).collect():
        assert row.used == sum(row.sizes) <= row.capacity and row.capacity in (64, 256, 512)
        assert all(row.used > n for n in (64, 256) if n < row.capacity)
        for i, start, size in zip(row.doc_ids, row.starts, row.sizes):
            held.setdefault(i, []).append((start, size))
    for i, text in corpus().items():
        at = 0
        for start, size in sorted(held[i]):
            assert start == at
            at += size
        assert at == len(coder.encode(text)) + 1


def test_packing_takes_the_length_that_documents_fill():
    rng = np.random.default_rng(6)
    middle = rng.integers(550, 901, 5000)
    cases = [
        (np.full(3000, 520), 0.95),
        (middle, 0.96),
        (np.concatenate([middle, rng.integers(20, 200, 500)]), 0.96),
        (np.clip(rng.lognormal(6, 1, 5000).astype(int), 1, 8192), 0.99),
    ]
    for sizes, full in cases:
        place, final = packing.best_fit(sizes)
        used = np.bincount(place, sizes)
        assert all(used[k] <= n for k, n in final.items()) and len(used) == len(final)
        assert sizes.sum() / sum(final.values()) >= full


def test_leaks_also_with_other_values(spark):
    question = "a train leaves Paris at 9 and covers 120 km in 2 hours while Anna waits 9 minutes for it near the old station"
    other = question.replace("Paris", "Rome").replace("9", "7").replace("120", "350").replace("Anna", "Maria")
    mixed = question.replace("at 9", "at 7")
    texts = {1: "Intro. Then " + question, 2: f"So {other} today", 3: mixed, 4: " ".join(prose(300, 1)), 5: None, 6: ""}
    items = spark.createDataFrame([(1, question), (1, question), (2, None), (3, "short one")], "item_id long, text string")
    got = {r.doc_id: r.changed_slots for r in leaks.leaked_questions(table(spark, texts), items).collect()}
    assert got.keys() >= {1, 2} and got.keys() <= {1, 2, 3} and got[1] == 0 and got[2] >= 4
    assert {r.doc_id for r in leaks.without_leaks(table(spark, texts), items).collect()} >= {4, 5, 6}


def test_leaks_with_values_at_odds(spark):
    # made-up question: one of two equal numbers changed, two numbers become equal, and most numbers at odds
    text = "a farmer keeps {} hens in the old barn behind the mill and every morning he walks down to the river with a basket of eggs before he sells {} eggs at the market"
    many = "take {} then {} more and {} less and add {} to it before you give {} back and then keep {} for later"
    items = spark.createDataFrame(
        [(1, text.format(9, 9)), (2, text.format(3, 5).replace("hens", "ducks")), (3, many.format(1, 1, 2, 2, 3, 3))],
        "item_id long, text string",
    )
    texts = {
        1: text.format(9, 7),
        2: text.format(4, 4).replace("hens", "ducks"),
        3: many.format(4, 5, 6, 7, 8, 9),
    }
    got = {(r.doc_id, r.item_id): r for r in leaks.leaked_questions(table(spark, texts), items).collect()}
    assert got[1, 1].changed_slots == 1 and got[2, 2].changed_slots == 2 and not any(i == 3 for i, _ in got)
    assert 0.5 <= got[2, 2].coverage < got[1, 1].coverage < 1


def test_licences_equal_a_plain_search(spark):
    texts = {
        1: "Released under the MIT License. under the mit license",
        2: "Apache-License, Version 2.0 and CC BY-NC",
        3: None,
        4: "this work is licensed under the famous gnu general public license version 3",
        5: "nothing here",
    }
    got = {r.doc_id: r for r in licenses.license_notices(table(spark, texts)).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [k for _, p in licenses.PHRASES for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        row = got[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(places, default=None), max(places, default=None))
    assert got[2].base_labels == "apache-2,cc-by-nc" and got[4].labels == "gpl-3" and got[5].labels == ""


def test_licences_are_told_apart_by_their_deciding_words(spark):
    gpl = "under the terms of the GNU General Public License as published by the Free Software Foundation"
    want = {
        "Licensed under a Creative Commons Attribution 4.0 International License": "",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        "This work is licensed under the GNU General Public License version 2": "gpl",
        "This work is licensed under the GNU General Public License version 3": "gpl-3",
        "This work is licensed under the GNU Lesser General Public License version 3": "",
        "Licensed under the Apache License, Version 1.1": "apache",
        "Licensed under the Apache License, Version 2.0": "apache-2",
        gpl: "gpl",
        gpl + ", either version 2 of the License, or any later version": "gpl",
        gpl + ", either version 3 of the License, or any later version": "gpl-3",
    }
    docs = table(spark, dict(enumerate(want)))
    got = {r.doc_id: r.labels for r in licenses.license_notices(docs.union(docs)).collect()}
    assert [got[i] for i in range(len(want))] == list(want.values())


def test_licences_with_words_inserted_in_one_place(spark):
    texts = {
        1: "This work is licensed under the terms of the GNU General Public License version 3",
        2: "This work is licensed under the terms of the GNU General Public License version 2",
        3: "Licensed under a Creative Commons Attribution " + "and so on " * 9 + "ShareAlike 4.0 International License",
        4: "General Public License version 3 this work is licensed under the GNU",
    }
    got = {r.doc_id: r.labels for r in licenses.license_notices(table(spark, texts)).collect()}
    assert got == {1: "gpl-3", 2: "gpl", 3: "", 4: ""}


def labelled(spark, good: str, bad: str, column: str, other: str):
    """400 texts, of which every third holds made-up marks of the label 1."""
    texts = {i: " ".join(prose(40, i) + [bad if i % 3 == 0 else good] + prose(40, i + 1000)) for i in range(400)}
    labels = spark.createDataFrame([(i, int(i % 3 == 0), None) for i in texts], f"doc_id long, {column} int, {other} int")
    return table(spark, texts | {900: None, 901: ""}), labels


def test_toxicity_on_held_out_documents(spark):
    docs, labels = labelled(spark, "friend", "zwonk", "toxic", "quality")
    rows = toxicity.toxicity(docs, labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 900]
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in held]) > 0.95


def test_toxicity_where_most_toxic_texts_are_too_long_to_learn_from(spark):
    docs, labels = labelled(spark, "friend", "zwonk", "toxic", "quality")
    padding = F.lit(" " + " ".join(prose(1000, 5000)))
    long = (F.col("doc_id") % 3 == 0) & (F.col("doc_id") % 5 != 0)
    docs = docs.withColumn("text", F.when(long, F.concat("text", padding)).otherwise(F.col("text")))
    rows = toxicity.toxicity(docs, labels, per_class=25, longest=2000).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 900]
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in held]) > 0.9


def test_quality_on_held_out_documents(spark):
    docs, labels = labelled(spark, "$$$ " * 40, "fine", "quality", "toxic")
    rows = quality.quality(docs, labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 900]
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in held]) > 0.95


def test_empty_tables(spark, nothing, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    folder = str(tmp_path / "none")
    results = [
        jaccard.similar_groups(nothing),
        suffixes.shared_passages(nothing),
        suffixes.without_copied_passages(nothing),
        toxicity.toxicity(nothing, labels),
        quality.quality(nothing, labels),
        leaks.leaked_questions(nothing, items),
        licenses.license_notices(nothing),
        packing.packed_sequences(nothing),
        wavelet.token_index(wavelet.write_tokens(nothing, folder), folder),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_pipeline_stages_keep_the_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(300)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns and 0 < kept.count() <= 300
