"""The corpus operators on small rows, odd ones included, against plain recomputation. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagscope.llm import (
    decontamination,
    exchange,
    language_model,
    near_duplicates,
    packing,
    phrases,
    pseudonyms,
    quality,
    repeated_words,
    repeats,
    secrets,
    token_files,
    toxicity,
)
from tagscope.llm.tokens import Encoder
from tagscope.sources import fresh_path

RNG = random.Random(5)
WORDS = [f"w{i}" for i in range(400)]


def _words(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def _docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "x", i, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, votes string, n_chars bigint, place string")


ODD = [None, "", " \n\t", "one", "é" * 60, "a " * 3000]


def _tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_pseudonyms_keep_format_and_links(spark):
    docs = _docs(spark, ["pay 4111 1111 1111 1111 on 2001-02-03", "4111111111111111 or 4111111111111112", "call (212) 555-0123, 10.1.2.3, Me@x.org", *ODD])
    out = {r.doc_id: r for r in pseudonyms.pseudonymize(docs, "k'ey").collect()}
    card = out[0].text[4:23]
    assert card != "4111 1111 1111 1111" and card[4::5] == "   " and out[1].text == f"{card.replace(' ', '')} or 4111111111111112"
    total = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(card.replace(" ", ""))))
    assert total % 10 == 0
    assert "555-0123" not in out[2].text and "10.1.2.3" not in out[2].text and "Me@" not in out[2].text and out[2].text.endswith("@x.org")
    assert [out[i].text for i in range(3, 9)] == ODD and [out[i].n_replaced for i in range(9)] == [2, 1, 3, *[0] * 6]
    assert pseudonyms.pseudonymize(docs.limit(0), "k").count() == 0


def test_cards_next_to_other_numbers(spark):
    """Made-up numbers around a well-known test card: it gets the same pseudonym as when it stands alone."""
    card, plain = "4111 1111 1111 1111", "4111111111111111"
    texts = [card, plain, f"{card} 12/27", f"{plain} 123", f"2 {plain}", f"1234 {card}", f"{card} {card} 7", f"{plain} 212-555-0123", f"7 {card} 10.1.2.3", "1 2 3 " * 5000]
    out = [(r.text, r.n_replaced) for r in pseudonyms.pseudonymize(_docs(spark, texts), "k").orderBy("doc_id").collect()]
    new, joined = out[0][0], out[1][0]
    assert new != card and joined == new.replace(" ", "")
    assert out[2:7] == [(f"{new} 12/27", 1), (f"{joined} 123", 1), (f"2 {joined}", 1), (f"1234 {new}", 1), (f"{new} {new} 7", 2)]
    assert out[7][0].startswith(f"{joined} ") and "555-0123" not in out[7][0] and out[7][1] == 2
    assert out[8][0].startswith(f"7 {new} ") and "10.1.2.3" not in out[8][0] and out[8][1] == 2


def test_pseudonyms_are_one_to_one(spark):
    docs = spark.range(0, 3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("10.0."), F.floor(F.col("id") / 250), F.lit("."), F.col("id") % 250).alias("text"))
    assert pseudonyms.pseudonymize(docs, "k").select("text").distinct().count() == 3000


def test_gradient_matches_differences():
    rng = np.random.default_rng(0)
    flat = language_model.first_weights(np.zeros(language_model.CLASSES)).astype(np.float64)
    before, now = rng.integers(0, language_model.CLASSES, (2, 5, 3))
    fresh, real, state = rng.random((5, 3)) < 0.3, rng.random((5, 3)) < 0.8, rng.normal(size=(3, language_model.UNITS))

    def loss(w):
        return language_model.gradient(language_model.unpack(w), before, now, fresh, real, state)

    found = loss(flat)[0]
    for i in rng.integers(0, len(flat), 40):
        step = np.zeros_like(flat)
        step[i] = 1e-3
        assert abs((loss(flat + step)[2] - loss(flat - step)[2]) / 2e-3 - found[i]) < 1e-5


def test_state_is_carried_through_long_texts():
    flat = language_model.first_weights(np.zeros(language_model.CLASSES, np.float32))
    parts = [np.random.default_rng(n).integers(0, language_model.CLASSES, n) for n in (1, 5, 700, 33)]
    alone = [language_model.score_classes(flat, [p])[0] for p in parts]
    assert np.allclose(language_model.score_classes(flat, parts), alone, rtol=1e-5)


def test_likelihoods_of_held_out_texts_beat_word_frequencies(spark):
    """Two invented languages: knowing the last words tells which one comes next."""
    texts = [" ".join(RNG.choice(["ab", "cd"][i % 2]) + str(RNG.randrange(200)) for _ in range(60)) for i in range(600)]
    docs = _docs(spark, texts + ODD)
    got = language_model.score(docs, F.col("doc_id") % 10 == 0).collect()
    assert len(got) == len(texts) + len(ODD)
    held = [r for r in got if r.held_out and r.doc_id < len(texts)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert {r.doc_id - 600: r.n_tokens for r in got if r.doc_id >= 600} == {0: 1, 1: 1, 2: 1, 3: 2, 4: 2, 5: 3001}
    assert language_model.score(docs.limit(0), F.lit(False)).count() == 0


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_model_beats_word_frequencies_on_held_out_documents(spark, request, folder):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet")
    scored = language_model.score(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0).filter("held_out")
    score, base, tokens = scored.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert score / tokens > base / tokens + 0.2


def test_every_token_is_learned_from(spark):
    texts = [_words(n) for n in (1, 30, 2000, 5000)] * 5
    counts = spark.createDataFrame([(w, 1) for w in WORDS], "word string, uses bigint")
    known = language_model.vocabulary(counts)
    shared, flat = spark.sparkContext.broadcast(known), language_model.first_weights(known.prior)
    rounds = [language_model.learn(_docs(spark, texts), shared, flat, k) for k in range(language_model.ROUNDS)]
    assert sum(r.filter("place = 0").agg(F.sum("n")).first()[0] or 0 for r in rounds) == sum(len(language_model.words(t)) for t in texts)


def test_suffix_order_and_repeats(spark):
    rng = np.random.default_rng(1)
    for letters in (1, 2, 5):
        text = rng.integers(97, 97 + letters, 300).astype(np.uint8)
        order = repeats.suffix_order(text)
        found = [text.tobytes()[i : i + 50] for i in order]
        assert sorted(order) == list(range(300)) and found == sorted(found)
    passage = _words(40)
    texts = [f"{_words(30)} {passage} {_words(9)}", f"{_words(5)} {passage}", passage, passage * 3, *ODD, _words(50), "é" * 60]
    first: dict[bytes, int] = {}
    for r in sorted(repeats.remove_repeats(_docs(spark, texts)).collect()):
        data = (texts[r.doc_id] or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], r.doc_id) < r.doc_id:
                gone[i : i + 50] = True
        assert r.kept == bytes(np.frombuffer(data, np.uint8)[~gone]) and r.n_removed == gone.sum(), r.doc_id
    assert repeats.remove_repeats(_docs(spark, texts).limit(0)).count() == 0


def test_frequent_phrase_in_new_surroundings(spark, monkeypatch):
    """Keys with many segments give the same result when their strings are spread."""
    phrase, longer = _words(6), _words(14)
    texts = [f"{_words(12)} {phrase if i % 3 else longer} {_words(12)}" for i in range(60)] + ODD
    docs = _docs(spark, texts)
    whole = sorted(repeats.remove_repeats(docs).collect())
    spread = []
    monkeypatch.setattr(repeats, "_spread", lambda rows, f=repeats._spread: spread.append(rows.groupBy("key").count().count()) or f(rows))
    monkeypatch.setattr(repeats, "MANY", 5)
    assert sorted(repeats.remove_repeats(docs).collect()) == whole
    assert spread[0] > 0 and sum(r.n_removed > 0 for r in whole) >= 19


def test_contamination_with_short_and_long_items(spark):
    item = _words(30)
    words = item.split()
    texts = [f"{_words(20)} {' '.join(words[3:17]).upper()}, {_words(5)}", " ".join(words[:12]), "a one-liner: Tiny item!", f"{item} {item}", *ODD]
    benchmark = spark.createDataFrame([("a", item), ("b", "tiny item"), ("b", "tiny item"), ("c", None), (None, "one"), ("d", "")], "item_id string, text string")
    docs = _docs(spark, texts)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.scan(docs, benchmark).collect()}
    assert got[0] == (39, 14, ["a"]) and got[1] == (12, 0, []) and got[2] == (5, 2, ["b"]) and got[3] == (60, 60, ["a"])
    assert [got[i] for i in (4, 5, 6)] == [(0, 0, [])] * 3
    kept = decontamination.decontaminate(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, *range(4, 10)]
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == len(texts)


def _contamination(texts, items):
    """For each text: words, hit words and items, by comparing every window with every place."""
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        words = split.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        for i in range(max(len(words) - 12, min(len(words), 1))):
            windows[tuple(words[i : i + 13])].add(item)
    sizes = {len(w) for w in windows}
    for text in texts:
        words = split.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        hit, found = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(words[i : i + size])]
        yield len(words), len(hit), sorted(found)


@pytest.mark.parametrize("sent", [True, False])
def test_contamination_equals_comparing_all_windows(spark, monkeypatch, sent):
    if not sent:
        monkeypatch.setattr(decontamination, "BROADCAST_CHARS", -1)
    rng = random.Random(8)
    items = [(f"i{n}", " ".join(rng.choice("abC") for _ in range(rng.choice([0, 1, 2, 5, 12, 13, 14, 30, 70])))) for n in range(40)] + [("none", None), ("i1", "a-b c")]
    items = [(i, t) for i, t in items if len((t or "").split()) != 1]
    texts = [*ODD]
    for _ in range(60):
        own = " ".join(rng.choice("abcdefg") for _ in range(rng.randrange(30)))
        passage = (rng.choice(items)[1] or "").split()
        at = rng.randrange(len(passage) + 1)
        texts.append(f"{own}, {' '.join(passage[at : at + rng.randrange(40)])}. {own}")
    found = decontamination.scan(_docs(spark, texts), spark.createDataFrame(items, "item_id string, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == dict(enumerate(_contamination(texts, items)))


def test_contamination_by_a_very_long_item(spark):
    """An item of 100,000 words, met whole and in part."""
    words = [f"w{RNG.randrange(5000)}" for _ in range(100_000)]
    texts = [" ".join(words), " ".join(["x", *words[500:520], "y"]), " ".join(words[500:512])]
    found = decontamination.scan(_docs(spark, texts), spark.createDataFrame([("long", " ".join(words))], "item_id string, text string"))
    assert [(r.n_words, r.n_hit) for r in found.orderBy("doc_id").collect()] == [(100_000, 100_000), (22, 20), (12, 0)]


def test_toxicity_reads_disguised_words(spark):
    clean = [f"the {_words(20)} moron idiot trash" for _ in range(300)]
    model = toxicity.letter_model(toxicity.count_letters(_docs(spark, clean)))
    assert toxicity.restore_words("1d10t m0ron tr@@@sh i d i o t, plain 2024", model, {}) >= {"idiot", "moron", "trash", "plain", "2024"}
    texts = [f"{_words(30)} {'idiot' if i % 5 == 0 else 'friend'} {_words(30)}" for i in range(600)] + ["you 1d10t", *ODD]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)], "doc_id bigint, toxic int")
    score = toxicity.scorer(docs, labels)
    got = {r.doc_id: r.s for r in docs.select("doc_id", score(F.col("text")).alias("s")).collect()}
    assert all((got[i] > 0.5) == (i % 5 == 0) for i in range(500, 600)) and got[600] > 0.3
    assert all(0 <= got[i] < 0.3 for i in range(601, 607))


def test_disguises_at_edges_in_runs_and_by_repetition(spark):
    """Made-up insults, each disguised in a way that hides its edges."""
    plain = ["that is a stupid man", "you are an asshole and a moron", "what a day it is", "some stupid people"] * 50
    model = toxicity.letter_model(toxicity.count_letters(_docs(spark, plain)))

    def read(text):
        return toxicity.restore_words(text, model, {})

    assert "stupid" in read("$tupid") and "asshole" in read("(@sshole)") and "stupid" in read("stupid!")
    assert read("a s t u p i d man") >= {"a", "stupid", "man"} and "moron" in read("you m o r o n, yes")
    assert "stupid" in read("s" * 9 + "t" * 9 + "upi" + "d" * 20)


def test_quality_verdicts(spark):
    good = [f"{_words(120)}." for _ in range(80)]
    shouting = [" ".join(f"{w.upper()}XX!!" for w in _words(100).split()) for _ in range(12)]
    docs = _docs(spark, good + shouting + ODD)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(80))
    got = quality.judge(docs).filter("doc_id = 97").first().quality
    assert (got.n_words, got.n_repeat_words, got.base_failed) == (3000, 3000, True)
    assert quality.judge(docs.limit(0)).count() == 0


def test_packing_keeps_every_token(spark):
    file = _tokenizer("word_bpe_49k.json")
    texts = [_words(RNG.randint(1, 900)) for _ in range(60)] + ODD
    whole = dict(enumerate(Encoder(file).encode([t or "" for t in texts])))
    used: dict[int, list] = {}
    at = dict.fromkeys(whole, 0)
    for r in sorted(packing.pack_documents(_docs(spark, texts).repartition(2), file).collect()):
        ids = whole[r.doc_id] + b"\1\0\0\0"
        assert r.start == at[r.doc_id] and r.ids_crc32 == zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)]) and r.doc_tokens == len(ids) // 4
        at[r.doc_id] += r.length
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all(at[d] == len(x) // 4 + 1 for d, x in whole.items())
    for pieces in used.values():
        ends = [o + n for o, n in sorted(pieces)]
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= packing.WINDOW


def test_differencing_adds_a_window_when_one_is_full():
    assert sorted(map(len, packing.pack([6, 6, 6], 10))) == [1, 1, 1]
    assert packing.pack([5, 5, 5, 5], 10) and max(sum([8, 7, 6, 5, 4][i] for i in w) for w in packing.divide([8, 7, 6, 5, 4], 2)) <= 16


def test_secrets_and_their_places(spark):
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"  # made up for the test, like all secrets here
    value, digits = zlib.crc32(body.encode()), ""
    while value:
        value, digit = divmod(value, 62)
        digits = secrets.BASE62[digit] + digits
    token = f"ghp_{body}{digits.rjust(6, '0')}"
    text = f"é Password = \"hunter22\" AKIA{'Q' * 16} {'0f' * 12} {token} {token[:-1]}! token: abc"
    found = secrets.find_secrets(text)
    assert [(k, text[s:e]) for s, k, e in found] == [("assign", 'Password = "hunter22'), ("access", "AKIA" + "Q" * 16), ("hex", "0f" * 12), ("checked", token)]
    docs = _docs(spark, [text, *ODD])
    out = [r.text for r in secrets.redact_secrets(docs).orderBy("doc_id").collect()]
    assert "hunter22" not in out[0] and out[0].count("[secret]") == 4 and out[1:] == ODD


def test_token_files_round_trip(spark):
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    assert (token_files.unpack_ranks(*token_files.pack_ranks(numbers), len(numbers)) == numbers).all()
    file, folder = _tokenizer("byte_bpe_50k.json"), fresh_path(spark, "corpus-test")
    texts = [_words(RNG.randint(1, 300)) for _ in range(40)] + ODD
    token_files.write_corpus(_docs(spark, texts), folder, file)
    at, got = 0, sorted(token_files.read_corpus(spark, folder).collect())
    assert [r.doc_id for r in got] == list(range(len(texts)))
    for r, ids in zip(got, Encoder(file).encode([t or "" for t in texts]), strict=True):
        assert r.start == at and bytes(r.ids) == ids + b"\0\0\0\0"
        at += len(r.ids) // 4


def test_ids_travel_in_two_bytes_where_they_fit():
    for numbers, width in (([0, 7, 65535], 2), ([0, 65536, 2**32 - 1], 4)):
        kept = token_files.narrow(np.array(numbers, "<u4").tobytes())
        assert len(kept) == 1 + width * len(numbers) and token_files.widen(kept).tolist() == numbers


def test_token_files_count_and_write_few_rows_at_a_time(spark, monkeypatch):
    """Workers hold a batch of ids in several forms, so the steps that read all of them run with small batches."""
    docs, folder = _docs(spark, ["a b", "c"]), fresh_path(spark, "corpus-test")
    seen, name = {}, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    count, write = type(docs).toPandas, type(docs.write).parquet
    monkeypatch.setattr(type(docs), "toPandas", lambda df: seen.update(count=spark.conf.get(name)) or count(df))
    monkeypatch.setattr(type(docs.write), "parquet", lambda to, path, *rest, **more: seen.update({path: spark.conf.get(name)}) or write(to, path, *rest, **more))
    token_files.write_corpus(docs, folder, _tokenizer("byte_bpe_50k.json"))
    assert seen["count"] == seen[f"{folder}/blocks"] == "1000" and spark.conf.get(name) == before


def test_near_duplicates_against_all_pairs(spark):
    texts = []
    for _ in range(12):
        words = _words(150).split()
        for _ in range(8):
            copy = list(words)
            for _ in range(RNG.randint(0, 5)):
                copy[RNG.randrange(150)] = "changed"
            texts.append(" ".join(copy))
    texts += [*ODD, "one", "a b", "A  b"]
    sets = [(lambda w: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())((t or "").lower().split()) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = sorted(near_duplicates.group(_docs(spark, texts), 85).collect())
    assert [(r.n_shingles, r.component_id, r.kept) for r in got] == [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group, strict=True))]
    assert near_duplicates.group(_docs(spark, texts).limit(0)).count() == 0


def test_near_copies_are_not_compared_in_all_pairs(spark, monkeypatch):
    """500 copies with edits of their own, a seventh of them too many for a link with the original, and two of those alike."""
    rng = random.Random(3)
    words = [f"o{i}" for i in range(150)]
    texts = [" ".join(words)]
    for n in range(500):
        copy = list(words)
        for at in rng.sample(range(3, 147), 5 if n % 7 == 0 else rng.randint(0, 2)):
            copy[at] = f"n{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    texts.append(texts[1].replace("o149", "end"))
    compared, compare = [], near_duplicates._compared
    monkeypatch.setattr(near_duplicates, "_compared", lambda pairs, docs: compared.append(pairs.count()) or compare(pairs, docs))
    got = {r.doc_id: r.component_id for r in near_duplicates.group(_docs(spark, texts), 85).collect()}
    sets = [{*near_duplicates.shingles(t).tolist()} for t in texts]
    for a in range(len(texts)):
        assert all(got[a] == got[b] for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    assert got[501] == got[1] and len(set(got.values())) > 20
    assert sum(compared) < 5 * len(texts)


def test_encoder_keeps_no_long_pieces():
    """Made-up texts without spaces, each a single piece: ids equal the tokenizer's own, and nothing of them stays in memory."""
    from tokenizers import Tokenizer

    rng = random.Random(2)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x4F00)) for _ in range(300)) + " end of it" for _ in range(300)] + ["a b  c", "", " x", "x" * 70 + " " + "y" * 70]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder, plain = Encoder(_tokenizer(name)), Tokenizer.from_file(_tokenizer(name))
        for _ in range(2):
            got = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)]
            assert got == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
        assert 0 < encoder.held < 5_000


@pytest.mark.parametrize("size", [None, 2_000])
def test_repeated_words_are_removed(spark, monkeypatch, size):
    """Against plain recomputation, in one slice and in many."""
    if size:
        monkeypatch.setattr(exchange, "BUNDLE", size)
        monkeypatch.setattr(exchange, "SLICE", size)
    passage = _words(45)
    texts = [f"{_words(30)} {passage}\t{_words(9)}", passage, f"{_words(5)} {passage.upper()}", f"{passage} {_words(3)} {passage}", *ODD, *[f"{_words(8)} {passage}" for _ in range(30)]]
    first: dict[str, tuple] = {}
    got = sorted(repeated_words.remove_repeated_words(_docs(spark, texts)).collect())
    assert len(got) == len(texts)
    for r in got:
        words = (texts[r.doc_id] or "").split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            if first.setdefault(" ".join(words[i : i + 20]), (r.doc_id, i)) != (r.doc_id, i):
                gone[i : i + 20] = [True] * 20
        assert (r.n_words, r.n_removed, r.kept) == (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)), r.doc_id
    assert repeated_words.remove_repeated_words(_docs(spark, texts).limit(0)).count() == 0


def _collocations(rows, support, top):
    """All phrases of up to five words counted one by one."""
    uses, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").lower()):
            words = piece.split()
            n[lang] += len(words)
            uses[lang].update(" ".join(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, c in uses.items():
        found = {p: a for p, a in c.items() if a >= support and " " in p}
        inside = {" ".join(w[i : i + k]) for p, a in found.items() for w in [p.split()] for k in range(2, len(w)) for i in range(len(w) - k + 1) if c[" ".join(w[i : i + k])] <= a}
        scored = []
        for p in found.keys() - inside:
            w = p.split()
            score, k = min((1000 * c[p] * n[lang] // (c[" ".join(w[:k])] * c[" ".join(w[k:])]), k) for k in range(1, len(w)))
            scored.append((-score, -c[p], p, c[" ".join(w[:k])], c[" ".join(w[k:])]))
        out += [(lang, i, p, -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard", [None, 3_000])
def test_collocations(spark, monkeypatch, shard):
    """Against plain counting, with whole languages in one shard and with more shards than the support."""
    if shard:
        monkeypatch.setattr(phrases, "SHARD", shard)
        monkeypatch.setattr(phrases, "MOST", 2 * shard)
    rng = random.Random(4)
    common = ["New York", "new york city, hall", "to be or not to be", "a a a a"]
    texts = [" ".join(rng.choice([*common, *WORDS[:60], ".", "is;"]) for _ in range(rng.randrange(60))) for _ in range(400)] + ODD
    rows = [(i, rng.choice(["en", "en", "de", None]), t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, phrase string")
    got = sorted(tuple(r) for r in phrases.collocations(docs, support=4, top=30).collect())
    assert got == _collocations([r[1:3] for r in rows], 4, 30) and len(got) > 60
    assert phrases.collocations(docs.limit(0)).count() == 0
