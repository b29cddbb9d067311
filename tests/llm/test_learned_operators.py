"""Learned operators on held-out texts, and web archives by round trip; all texts are made up for the tests."""

import hashlib
import io
import tracemalloc
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paylens.llm import compression_quality, language_id, language_model, toxicity, web_archive
from paylens.llm.packing import encode_words, read_tokenizer

random = np.random.default_rng(5)
ODD = [None, "", "\n ", "!?", "x " * 3000]


def texts(parts, count, length=60, seed=0):
    draw = np.random.default_rng(seed)
    word = lambda: "".join(draw.choice(parts, draw.integers(1, 4)))
    return [" ".join(word() for _ in range(length)) for _ in range(count)]


NORTH, SOUTH = ["sch", "ung", "ein", "ver", "lich"], ["cion", "que", "ado", "los", "mente"]


def frame(spark, rows):
    return spark.createDataFrame([(k, text, "own") for k, text in enumerate(rows)], "doc_id bigint, text string, score string")


def test_quality_by_compression(spark):
    good, bad = texts(NORTH, 300, seed=1), [t.replace(" ", "!! ").upper() for t in texts(NORTH, 300, seed=2)]
    model = compression_quality.fit([*((t, 1) for t in good[:250]), *((t, 0) for t in bad[:250])])
    scores = {r.doc_id: r.score for r in compression_quality.score_documents(frame(spark, [*good[250:], *bad[250:], *ODD]), model).collect()}
    right = [(scores[k] >= 0.5) == (k < 50) for k in range(100)]
    assert np.mean(right) > 0.95 and all(0 <= score <= 1 for score in scores.values()) and len(scores) == 105
    assert compression_quality.fit([]).scores(["any"])[0] == pytest.approx(0.5)


def test_toxic_grades_rise_with_toxic_words(spark):
    clean = texts(NORTH, 200, seed=3)
    toxic = [f"{t} {' '.join(random.choice(['gruffel', 'blarg', 'snorkt', 'wumpel'], n, replace=False))}" for t, n in zip(texts(NORTH, 120, seed=4), random.integers(1, 5, 120))]
    model = toxicity.fit([*((t, 0) for t in clean), *((t, 1) for t in toxic)])
    rows = [clean[0] + " more", clean[1] + " gruffel", clean[2] + " gruffel blarg snorkt wumpel", *ODD]
    graded = {r.doc_id: r for r in toxicity.grade_documents(frame(spark, rows), model).collect()}
    assert graded[0].severity < graded[1].severity < graded[2].severity <= 2
    assert graded[0].score < 0.25 <= graded[1].score and all(graded[k].score < 0.25 for k in range(3, 8))
    assert toxicity.fit([("any", 0)]).passing(["any"]).sum() < 1e-9


def test_languages_of_mixed_texts(spark):
    sample = [*((t, "aa") for t in texts(NORTH, 50, seed=6)), *((t, "bb") for t in texts(SOUTH, 50, seed=7)), ("привет мир", "cc")]
    model = language_id.fit(sample)
    north, south = texts(NORTH, 1, 40, seed=8)[0], texts(SOUTH, 1, 90, seed=9)[0]
    found = {r.doc_id: r for r in language_id.label_languages(frame(spark, [f"{north} {south}", "мир", *ODD]), model).collect()}
    assert [(s.lang, s.first_word, s.n_words) for s in found[0].spans] == [("aa", 0, 40), ("bb", 40, 90)]
    assert found[0].lang_pred == "bb" and found[1].lang_pred == "cc"
    assert [found[k].lang_pred for k in range(2, 6)] == ["und"] * 4
    assert language_id.label_languages(frame(spark, ["any"]), language_id.fit([])).first().lang_pred == "und"


def test_best_path_equals_step_by_step_search():
    lengths, penalty = np.array([1, 0, 63, 64, 65, 300]), 3.0
    scores = random.normal(size=(lengths.sum(), 3)) * 2
    path, at = language_id.best_path(scores, lengths, penalty), 0
    for length in lengths[lengths > 0]:
        part, labels = scores[at : at + length], path[at : at + length]
        best = part[0]
        for step in part[1:]:
            best = np.maximum(best, best.max() - penalty) + step
        total = part[np.arange(length), labels].sum() - penalty * (labels[1:] != labels[:-1]).sum()
        assert total == pytest.approx(best.max())
        at += length


def test_language_model_scores(spark):
    rows = [*texts(NORTH, 120, seed=10), *ODD, "É é É", "a , b a, b"]
    learned = F.expr("doc_id % 5 != 0")
    found = {r.doc_id: r for r in language_model.score_texts(frame(spark, rows), learned, read_tokenizer()).collect()}
    split = [(t or "").encode().lower().split() for t in rows]
    known = {}
    for k, words in enumerate(split):
        if k % 5:
            for word in words:
                known[word] = known.get(word, 0) + 1
    ends = sum(k % 5 != 0 for k in range(len(rows)))
    total = sum(known.values()) + ends
    share = lambda n: np.log10((n + 0.1) / (total + 0.1 * (len(known) + 2)))
    for k, words in enumerate(split):
        assert found[k].base_score == pytest.approx(sum(share(known.get(w, 0)) for w in words) + share(ends))
        assert (found[k].n_tokens, found[k].train_tokens) == (len(words) + 1, total) and found[k].score < 0
    held_out = range(0, 120, 5)
    assert sum(found[k].score for k in held_out) > sum(found[k].base_score for k in held_out)


def test_next_id_probabilities_add_up_to_one():
    counts = {k: 1 for k in range(5)} | {language_model.END: 1}
    classes = language_model.choose_classes(counts)
    pairs = np.zeros((language_model.CLASSES,) * 2)
    pairs[:6, :6] = np.arange(36).reshape(6, 6)
    model = language_model.build_model(counts, pairs, classes)
    start = np.array([1, 2, 1, 3, 1])
    whole = lambda k: 10 ** model.log10(np.r_[start, k], np.array([6]))[0] / 10 ** model.log10(start, np.array([5]))[0]
    likely = sum(whole(k) for k in counts)
    rest = [k for k in range(language_model.IDS) if k not in counts]
    assert likely + whole(rest[0]) * len(rest) == pytest.approx(1, abs=1e-3)


def small_model(seed=0):
    draw = np.random.default_rng(seed)
    ids = np.r_[np.arange(20), language_model.END]
    counts = dict(zip(ids.tolist(), draw.integers(1, 50, len(ids)).tolist()))
    pairs = np.zeros((language_model.CLASSES,) * 2, dtype=np.float32)
    pairs[:21, :21] = draw.integers(0, 9, (21, 21))
    model = language_model.build_model(counts, pairs, language_model.choose_classes(counts))
    model.distance[:] = draw.normal(size=len(model.distance)) / 4
    model.prepare()
    lengths = np.array([1, 70, 3, 300, 64, 200])
    texts = [np.r_[draw.integers(0, 20, n - 1), language_model.END].astype(np.int32) for n in lengths]
    return model, texts, lengths


def test_attention_in_blocks_equals_one_position_at_a_time():
    model, texts, lengths = small_model()
    size, block, end = language_model.SIZE, language_model.BLOCK, language_model.END
    row = lambda k, part: model.weights[model.row_of[k], part * size : (part + 1) * size]
    vector = lambda ids, k, part: row(ids[k - 1] if k else end, part) + row(ids[k - 2] if k > 1 else end, part + 1)
    begin = 0
    for ids, found in zip(texts, model.log10(np.concatenate(texts), lengths)):
        total = 0.0
        for k, right in enumerate(ids):
            current = ids[k - 1] if k else end
            counted = np.exp(model.weights[model.row_of[current], -1])
            offers = counted * model.follows[model.class_of[current], model.class_of[right]] * model.share[right]
            for j in range(max(0, (begin + k) // block * block - language_model.CONTEXT - begin), k):
                score = np.array([vector(ids, k, 0) @ vector(ids, j, 2)])
                weight = language_model.nearly_exp(score)[0] * np.exp(model.distance[k - j - 1])
                counted += weight
                offers += weight * (ids[j] == right)
            total += np.log10(offers / counted)
        assert found == pytest.approx(total, rel=1e-4)
        begin += len(ids)


def test_training_follows_the_slope_of_the_likelihood():
    model, texts, lengths = small_model(seed=1)
    ids = np.concatenate(texts)[:576]
    lengths = np.r_[lengths[:-1], 576 - lengths[:-1].sum()]
    rows, slope, by_distance = language_model.gradient(model, model.stream(ids, lengths), 0, 9)
    likelihood = lambda: model.log10(ids, lengths).sum() * np.log(10)
    for column in (3, 40, 70, 100, -1):
        at = int(np.abs(slope[:, column]).argmax())
        before = model.weights[rows[at], column]
        model.weights[rows[at], column] = before + 0.02
        above = likelihood()
        model.weights[rows[at], column] = before - 0.02
        assert (above - likelihood()) / 0.04 == pytest.approx(slope[at, column], rel=0.15)
        model.weights[rows[at], column] = before
    trainer, start = language_model.Trainer(model), likelihood()
    for _ in range(20):
        trainer.learn(ids, lengths)
    trainer.model.prepare()
    assert trainer.model.log10(ids, lengths).sum() * np.log(10) > start and likelihood() == start


def test_every_training_text_changes_the_weights_of_its_ids(spark):
    vocabulary = language_model.load_tokenizer(read_tokenizer()).get_vocab()
    words = sorted(w[:-4] for w in vocabulary if w.endswith("</w>") and len(w) > 9 and w[:-4].isascii() and w[:-4].isalpha())[:60]
    rows = frame(spark, [f"{word} {word} {word}" for word in words]).repartition(3)
    model = language_model.count_model(language_model.corpus_counts(rows, read_tokenizer()))
    before = model.weights.copy()
    language_model.train(model, rows, read_tokenizer())
    changed = (model.weights != before).any(axis=1)
    assert len(changed) > 60 and changed[:-1].all()  # the last row is that of ids which no text has


def test_spelled_words_differ_and_keep_their_ids():
    table = language_model.Speller(read_tokenizer())
    words = ["word", "word,", "word,,", "word", ",", "wor", "d", "É", "é", "ÉT", "Ét", "éT", "x\u00a0y", "a.b.", "\x01", "1,", "É,"]
    numbers = table.read(pa.array([" ".join(words), None, "word"]))
    ids, lengths = table.spelled(numbers)
    assert lengths[1] == 1 and (numbers == 0).sum() == 3 and len(numbers) == len(words) + 4
    spelled = {word: table.spelled(np.array([number, 0]))[0].tobytes() for word, number in zip(words, numbers)}
    assert len(set(spelled.values())) == len({word.encode().lower() for word in words})
    alone = table.spell([word.encode().lower() for word in words])
    assert alone[0].tolist() == ids[: lengths[0] - 1].tolist() and alone[1].sum() == lengths[0] - 1


def test_texts_are_spelled_once_for_counting_and_training(spark):
    rows = frame(spark, ["some words, some Wörter", None, "words", "x"]).repartition(1)
    spelled = language_model.spell_texts(rows, read_tokenizer()).checkpoint()
    counts = lambda texts: sorted(map(tuple, language_model.corpus_counts(texts, read_tokenizer()).collect()))
    assert counts(spelled) == counts(rows) and language_model.spell_texts(spelled, read_tokenizer()) is spelled
    table = language_model.Speller(read_tokenizer())
    ids, lengths = table.spelled(table.read(pa.array([r.text for r in rows.collect()])))
    batch = pa.RecordBatch.from_pylist([r.asDict() for r in spelled.collect()])
    ((_, found, sizes, starts),) = language_model.read_spelled(iter([batch]))
    assert found.tolist() == ids.tolist() and sizes.tolist() == lengths.tolist() and len(starts) == 10  # six words and four ends
    # New words may all consist of known parts.
    assert len(table.read(pa.array(["x,"]))) == 2


def test_plain_words_are_spelled_as_by_the_whole_tokenizer():
    table = language_model.Speller(read_tokenizer())
    letters = [chr(k) for k in range(0x61, 0x250) if chr(k).isalpha() and chr(k).lower() == chr(k)]
    words = ["straße", "übermäßig", "wordlike", "naïve,", "x1", *letters, *(f"a{k}b" for k in letters)]
    assert list(table.encode(words)) == list(encode_words(table.tokenizer, words))


def test_language_model_of_empty_tables(spark):
    rows = frame(spark, ["some words", None])
    nothing = language_model.score_texts(rows.limit(0), F.lit(True), read_tokenizer())
    untrained = language_model.score_texts(rows, F.lit(False), read_tokenizer()).collect()
    assert nothing.count() == 0
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in sorted(untrained, key=lambda r: r.doc_id)] == [(3, 0, 0), (1, 0, 0)]
    assert all(r.score < 0 for r in untrained)


def test_archives_return_what_was_written(spark, tmp_path):
    long, other = "<p>ö</p>" * 200, "<b>x</b>" * 300
    rows = [(1, "http://a", long), (2, "http://b c\n", long), (3, None, other), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    packages = web_archive.write_archives(pages, f"file://{tmp_path}/archives").checkpoint()
    got = {r.page_id: r for r in web_archive.read_archives(packages).collect()}
    assert {k: r.refers_to for k, r in got.items()} == {1: "2", 2: None, 3: None, 4: None, 5: None, 6: None, None: "2"}
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), got[page_id]
        assert (r.declared_bytes, r.declared_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.payload == (None if r.refers_to else payload)
    assert web_archive.read_archives(web_archive.write_archives(pages.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_wide_zip_directories_are_read(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    stream = io.BytesIO()
    page = {"page_id": 1, "url": "u", "payload": b"text" * 50, "payload_bytes": 200, "payload_digest": "d", "refers_to": None}
    assert web_archive.write_package(stream, iter([page, page | {"page_id": 2}])) == 2
    assert b"PK\x06\x06" in stream.getvalue()
    package = web_archive.ZipPackage(stream, len(stream.getvalue()))
    assert [(place["id"], web_archive.parse_record(record)["payload"]) for place, record in package.records()] == [(1, b"text" * 50), (2, b"text" * 50)]


def test_only_letters_have_a_language():
    model = language_id.fit([("the cat sat here", "en"), ("der hund lag dort", "de")])
    signs = "".join(chr(c) for c in range(0x3000) if not chr(c).isalpha())
    found = [lang for lang, _, _ in model.label(["½", "² Ⅷ", signs, "cat½", ""])]
    assert found == ["und", "und", "und", "en", "und"]


def test_many_languages_need_little_memory():
    scores = np.random.default_rng(2).random((60_000, 100))
    tracemalloc.start()
    path = language_id.best_path(scores, np.full(200, 300), 1.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(path) == len(scores) and peak < 8 * scores.nbytes
