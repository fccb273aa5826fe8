"""The corpus operators on small tables with odd rows. All texts, credentials and pages are made up for the test."""

import collections
import hashlib
import itertools
import os
import random
import re
import weakref

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripweave.llm import bpe, decontaminate, jaccard_join, language_id, license_scan, line_dedup, quality, secret_scan, shards, staging, warc
from tripweave.llm.automaton import Automaton
from tripweave.llm.components import components
from tripweave.llm.lexicon import Lexicon, compiled
from tripweave.plans.storage import fresh_dir, shared_root

RNG = random.Random(7)
WORDS = ["".join(RNG.choice("abcdefghijklmnop") for _ in range(RNG.randint(3, 9))) for _ in range(400)]


def prose(n, seed):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


ODD = [(None, "a text without an id"), (1, None), (2, ""), (3, " \n\t"), (4, prose(30_000, 1)), (5, "same"), (5, "same"), (5, "other")]


def test_every_operator_takes_odd_and_empty_tables(spark, docs, tmp_path):
    odd, none, tokenizer = docs(ODD), docs([]), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    questions = spark.createDataFrame([(1, None), (2, ""), (None, prose(30, 2))], "item_id long, text string")
    jobs = {
        "quality": lambda d: quality.judged(d, d.columns),
        "lines": line_dedup.with_kept_text,
        "near": jaccard_join.classes,
        "shards": lambda d: shards.uniform_shards(d, 3),
        "secrets": secret_scan.scanned,
        "licenses": license_scan.scanned,
        "languages": lambda d: d.select(language_id.identified(F.col("text"), language_id.learned(d))),
        "tokens": lambda d: bpe.encoded(d, tokenizer),
        "tokens and back": lambda d: bpe.round_trip(d, tokenizer),
        "leaks": lambda d: decontaminate.without_leaks(d, questions),
    }
    for name, job in jobs.items():
        assert job(odd).count() == len(ODD), name
        assert job(none).count() == 0, name
    assert jaccard_join.one_of_each(odd).count() == 5  # null, blank and empty texts are copies, and so are equal rows


def test_quality_measures_and_hosts(spark, docs):
    good, short = prose(60, 3), "too short"
    loop = "one two three four five six seven eight " * 5
    mixed = docs([(1, good), (2, short), (3, loop)]).union(docs([(100 + i, short) for i in range(60)] + [(99, good + " end")], source="bad"))
    many = mixed.union(docs([(1000 + i, prose(50, i)) for i in range(60)]))
    found = {r["row"]["doc_id"]: r for r in quality.judged(many, ["doc_id"]).collect()}
    assert found[1]["kept"] and not found[2]["kept"] and not found[3]["kept"]
    assert found[3]["n_repeat_words"] == 40
    assert not found[99]["base_failed"] and not found[99]["kept"]  # its host fails
    assert quality.beta_prior(2, 100, 0, 0.0) == (0.0, 1.0)


def test_line_dedup_keeps_each_line_once(spark, docs):
    line = "A line that many documents share"
    rows = [(3, f"{line}\nown three\n{line}"), (7, f"  {line.upper()} \nshort\n"), (9, "short\nthe last line of nine")]
    found = {r["row"]["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept"]) for r in line_dedup.deduplicated(docs(rows)).collect()}
    assert found == {3: (3, 0, rows[0][1]), 7: (3, 1, "short\n"), 9: (2, 0, rows[2][1])}


def test_perfect_hash_is_minimal_and_rejects_others():
    keys = np.random.default_rng(1).integers(0, 2**63, (2, 5000)).astype(np.uint64)
    levels, index = line_dedup.build_hash(*keys)
    assert sorted(index) == list(range(5000)) and (line_dedup.find(levels, *keys) == index).all()
    others = np.random.default_rng(2).integers(0, 2**63, (2, 1000)).astype(np.uint64)
    assert (keys[1][line_dedup.find(levels, *others)] != others[1]).all()  # fingerprints tell them apart


def test_near_duplicates_equal_brute_force(spark, docs):
    rows = []
    for group in range(12):
        base = prose(80, group).split()
        for copy in range(6):
            own = list(base)
            for at in random.Random(group * 10 + copy).sample(range(80), copy % 4):
                own[at] = "changed"
            rows.append((group * 100 + copy, " ".join(own)))
    hot = prose(60, 99).split()  # a large group of near copies, so that buckets split and blocks meet
    rows += [(10_000 + i, " ".join([*hot[: i % 60], f"w{i}", *hot[i % 60 :]])) for i in range(700)]
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows}
    texts = {frozenset(s): i for i, s in sets.items()}
    near = collections.Counter()
    edges = []
    for a, b in itertools.combinations(texts, 2):
        if len(a & b) >= 0.8 * len(a | b):
            near[a] += 1
            near[b] += 1
            edges.append((texts[a], texts[b]))
    found = {r["row"]["doc_id"]: r for r in jaccard_join.classes(docs(rows)).collect()}
    assert {i: r["n_links"] for i, r in found.items()} == {i: near[frozenset(s)] for i, s in sets.items()}
    assert all(found[a]["class_id"] == found[b]["class_id"] for a, b in edges)
    assert sum(r["first"] for r in found.values()) == len({r["class_id"] for r in found.values()})


def test_links_are_counted_once_where_blocks_are_empty(spark, docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET_SHINGLES", 150)  # so that every pair is dealt to several blocks
    rows = [(2 * i + end, f"{prose(80, 300 + i)} end{end}") for i in range(12) for end in (0, 1)]
    assert {r["n_links"] for r in jaccard_join.classes(docs(rows)).collect()} == {1}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "u long, v long")
    assert {r["node"]: r["root"] for r in components(edges).collect()} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_leaks_and_changed_parameters(spark, docs):
    question = "A train leaves the old station with 120 people and after 3 stops another 120 people join Maria on board."
    changed = question.replace("120", "75").replace("3", "4").replace("Maria", "Tomas")
    broken = question.replace("120", "75", 1)
    items = spark.createDataFrame([(1, question), (2, prose(30, 5))], "item_id long, text string")
    rows = docs([(1, prose(50, 6) + ". " + question), (2, changed), (3, broken), (4, prose(60, 8))])
    found = {(r["doc_id"], r["item_id"]): r["reparameterised"] for r in decontaminate.leaks(rows, items).collect()}
    assert found == {(1, 1): False, (2, 1): True}
    assert {r["doc_id"] for r in decontaminate.without_leaks(rows, items).collect()} == {3, 4}


def test_copies_of_questions_with_few_plain_words(spark, docs):
    numbers = "Compute 3 + 5 * 12 - 7 / 2 + 9 * 4 - 1 and give the result as a whole number"
    short = "Who painted the Mona Lisa?"
    names = "Did Anna, Boris, Clara, David, Elena or Felix sell the house to Greta, Henry, Irina and Jonas?"
    items = spark.createDataFrame([(1, numbers), (2, short), (3, names), (4, "?!")], "item_id long, text string")
    rows = docs([(1, f"{prose(9, 1)} {numbers}"), (2, f"{prose(9, 2)}. {short} {prose(9, 3)}"), (3, names.lower()), (4, names.replace(" ", "\n")), (5, "who painted the mona"), (6, "")])
    found = [(r["doc_id"], r["item_id"], r["coverage"], r["reparameterised"]) for r in decontaminate.leaks(rows, items).collect()]
    assert sorted(found) == [(1, 1, 1.0, False), (2, 2, 1.0, False), (3, 3, 1.0, False), (4, 3, 1.0, False)]


def test_numbers_in_words_are_parameters(spark, docs):
    question = "Anna had three red apples in her old basket and gave two of them away to friends"
    changed = question.replace("three", "five").replace("two", "four")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    [found] = decontaminate.leaks(docs([(1, changed), (2, prose(60, 8))]), items).collect()
    assert found["doc_id"] == 1 and found["reparameterised"]


def test_changed_parameters_may_become_equal(spark, docs):
    question = "Each of the 5 boxes in the old cellar holds some 3 lamps now and how many are there"
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    found = decontaminate.leaks(docs([(1, question.replace("5", "4").replace("3", "4"))]), items).collect()
    assert [(r["doc_id"], r["coverage"], r["reparameterised"]) for r in found] == [(1, 1.0, True)]


def test_a_repeated_phrase_is_no_leak(spark, docs):
    question = prose(15, 11)
    phrase = " ".join(question.split()[:8])
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    rows = docs([(1, " ".join(f"{phrase} {prose(20, 20 + i)}" for i in range(6))), (2, question)])
    assert [(r["doc_id"], r["n_windows"], r["coverage"]) for r in decontaminate.leaks(rows, items).collect()] == [(2, 8, 1.0)]


def test_hits_leave_the_words_of_their_text_behind(spark, docs):
    question = f"{prose(6, 12)} 5 {prose(6, 13)} 3 {prose(6, 14)}"
    found = decontaminate.leaks(docs([(1, " ".join([question] * 20))]), spark.createDataFrame([(1, question)], "item_id long, text string"))
    assert [(r["n_windows"], r["coverage"]) for r in found.collect()] == [(13, 1.0)]
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(plan) if "BroadcastHashJoin" in line)
    above, join = (re.search(r"\*\((\d+)\)", line) for line in plan[at - 1 : at + 1])
    # One compiled stage passes on the chosen columns only; else each hit is a row with all words of its text.
    assert "own_words" in plan[at - 1] and above and join and above[1] == join[1]


def test_license_texts_with_changes(docs):
    text = "Some words.\nreleased under the MIT licence\n\nPermission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.\n\nend"
    found = license_scan.scanned(docs([(1, text)])).first()["licenses"]
    assert [f["license"] for f in found] == ["ISC"] and text[found[0]["start"] : found[0]["end"]].startswith("Permission")
    assert license_scan.licenses_in("Released under the MIT License.", license_scan.Templates(license_scan.LICENSES))[0][0] == "MIT"


def test_neighbouring_licenses_are_told_apart():
    templates = license_scan.Templates(license_scan.LICENSES)
    for name, texts in license_scan.LICENSES.items():
        for text in texts:
            assert templates.best(license_scan.words(text)) == (name, 1.0)


def test_licenses_inside_longer_passages():
    templates = license_scan.Templates(license_scan.LICENSES)
    notice = "Copyright 2020 Jane Doe. Released under the MIT License."
    [(name, start, end, score)] = license_scan.licenses_in(notice, templates)
    assert (name, notice[start:end], score) == ("MIT", "Released under the MIT License", 1.0)
    for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1"):
        full = license_scan.LICENSES[name][-1]
        line = f"{prose(4000, 1)} {' '.join(full.split())} {prose(4000, 2)}"
        found = license_scan.licenses_in(line, templates)
        assert [f[0] for f in found] == [name] and found[0][3] > 0.99, name
    assert license_scan.licenses_in(prose(3000, 3), templates) == []


@pytest.mark.parametrize(
    ("text", "name"),
    [
        ("This project is licensed under the terms of the BSD license.", None),  # which of them is not said
        ("MIT License", "MIT"),
        ("Unlike the MIT License, ours has one more condition.", None),
        ("# SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1"),
        ("GNU Affero General Public License v3", "AGPL-3.0"),
        ("Eclipse Public License, Version 2.0", "EPL-2.0"),
    ],
)
def test_short_notices(text, name):
    found = license_scan.licenses_in(text, license_scan.Templates(license_scan.LICENSES))
    assert [f[0] for f in found] == ([name] if name else [])


def test_secrets_by_pattern_and_by_format(docs):
    r = random.Random(3)
    key = lambda n: "".join(r.choice("0123456789abcdef") for _ in range(n))
    # Made-up credentials: labelled ones to learn from, and one in upper case that no pattern knows.
    rows = [(i, f"token = \"{key(40)}\" and an {'ordinaryverylong' + 'word' * (i % 3)} here") for i in range(60)]
    odd = key(20) + "Z" + key(19)
    found = {x["row"]["doc_id"]: x["spans"] for x in secret_scan.scanned(docs([*rows, (99, f"look {odd[:8]}-{odd[8:12]}-{odd[12:28]} there")])).collect()}
    assert all([s["kind"] for s in found[i]] == ["assign", "hex"] for i in range(60))
    assert [k for _, k, _, _ in secret_scan.known_spans("secret: token = abcdefghijklmnop")] == []
    assert any(s["kind"] in ("format", "hex") for s in found[99])


def test_copies_do_not_change_what_is_learned(docs):
    # Made-up credentials; the first one stands in many copies of a document.
    rows = [(i, f"token = {hashlib.md5(str(i).encode()).hexdigest()}") for i in range(60)]
    once, often = (secret_scan.learned(docs(rows + rows[:1] * n)) for n in (0, 200))
    assert once.keys() == often.keys() == {"assign", "hex"}
    assert all(once[kind].arcs == often[kind].arcs for kind in once)


def test_automaton_prefers_its_format():
    learned = Automaton([f"{'0a' * n}" for n in range(3, 9)] * 20, 10)
    assert learned.score("0a0a0a0a") > learned.score("gggggggg") + 1


def test_languages_of_mixed_text(docs):
    # Made-up languages with alphabets of their own, and a third one in Greek letters.
    make = lambda letters, seed, n=300: " ".join("".join(random.Random(seed * 1000 + i).choices(letters, k=6)) for i in range(n))
    train = docs([(1, make("abcde", 1))], lang="x").union(docs([(2, make("vwxyz", 2))], lang="y")).union(docs([(3, make("αβγδε", 3))], lang="g"))
    model = language_id.learned(train)
    text = make("abcde", 4, 30) + ". " + make("vwxyz", 5, 20) + " " + make("αβγδε", 6, 10)
    spans = language_id.labelled_spans(text, model)
    assert [model.languages[s[2]] for s in spans] == ["x", "y", "g"]
    assert language_id.labelled_spans("12 34 !", model) == []
    scores = np.random.default_rng(5).normal(0, 12, (7, 3))
    value = lambda p: sum(scores[i, k] for i, k in enumerate(p)) - language_id.SWITCH * sum(a != b for a, b in zip(p, p[1:], strict=False))
    assert value(language_id.best_path(scores)) == pytest.approx(max(map(value, itertools.product(range(3), repeat=7))))


def test_warc_round_trip(spark):
    odd = ["\r", "\r\n", "a\r", "\r\r\n", "x\r\n\r\n", "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n", None, "é\n\r\n\r", "z" * 1500, "z" * 1500]
    pages = spark.createDataFrame([(i, f"http://a.example/b?c={i}#d" if i % 2 else None, x) for i, x in enumerate(odd)], "page_id long, url string, html string")
    path = fresh_dir(shared_root(spark), "warc-test")
    warc.write_captures(warc.with_originals(pages), path, "2024-01-01T00:00:00Z")
    found = {r["capture_id"]: r for r in warc.captures(warc.read_records(spark, path)).collect()}
    assert len(found) == len(odd) and all(len(r["requests"]) == len(r["metadata"]) == 1 for r in found.values())
    for i, text in enumerate(odd):
        record = found[f"<urn:capture:{i}>"]["response"]
        if i == 8:
            assert record["type"] == "revisit" and record["refers_to"] == "<urn:capture:9>" and record["declared_bytes"] == 1500
        else:
            payload = (text or "").encode()
            assert bytes(record["block"]).split(b"\r\n\r\n", 1)[1] == payload and record["payload_digest"] == hashlib.sha1(payload).hexdigest()


def test_files_without_compression_are_read_across_splits(spark, monkeypatch):
    pages = spark.range(400).selectExpr("id AS page_id", "NULL AS url", "repeat(concat('line ', id, '\\r\\n'), 100 + id % 7) AS html")
    packed, plain = (fresh_dir(shared_root(spark), "warc-plain") for _ in range(2))
    warc.write_captures(warc.with_originals(pages), packed, "2024-01-01T00:00:00Z")
    spark.read.option("lineSep", "\r\n").text(packed).coalesce(1).write.option("lineSep", "\r\n").text(plain)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        assert spark.read.text(plain).rdd.getNumPartitions() > 5
        digests = lambda path: sorted(r[0] for r in warc.read_records(spark, path).select("payload_digest").collect())
        found = digests(plain)
        assert len(found) == 1200 and found == digests(packed)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_tokens_equal_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoder = tokenizers.Tokenizer.from_file(path), bpe._Encoder(bpe.read_vocabulary(path), None)
    letters = list("abc  \n\t'sSΣσİıéÉßﬁK12٣½²中文한국é  \x85\x1c!?..--<|>😀𝒜ǅ")
    r = random.Random(1)
    texts = ["".join(r.choices(letters, k=r.randint(0, 14))) for _ in range(3000)] + ["a" * 3000, "x<|endoftext|>Y <|startoftext|>"]
    texts += [" ".join("".join(r.choices("aeinrstßé'", k=r.randint(1, 12))) for _ in range(20_000))]  # many new words at once
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
    assert [encoder.encode([text])[0] for text in texts] == encoder.encode(texts)


def test_workers_keep_the_last_vocabulary_only(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(bpe.SparkFiles, "get", lambda name: path)
    vocabulary = weakref.ref(bpe._vocabulary("first"))
    assert bpe._vocabulary("first") is vocabulary()
    encoder = weakref.ref(bpe._encoder("second", None))
    assert bpe._encoder("second", None) is encoder() and vocabulary() is None
    bpe._encoder("third", None)
    assert encoder() is None


def test_decoded_texts_equal_the_library(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    frame = docs([*ODD, (8, "Ünïcode, 12 <|endoftext|> don't")])
    found = bpe.round_trip(frame, path).collect()
    assert len(found) == len(ODD) + 1
    for r in found:
        ids = library.encode(r["row"]["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
    tokenizer = bpe.Tokenizer(spark, path, [])
    again = frame.select(tokenizer.decode(tokenizer.encode(F.col("text"))).alias("decoded")).collect()
    assert sorted(r["decoded"] for r in again) == sorted(r["decoded"] for r in found)


def test_lexicon_returns_its_words_only(tmp_path):
    words = {w.encode(): [i, i + 1][: 1 + i % 2] for i, w in enumerate({*WORDS, "a", "ab", "abc", "é"})}
    (tmp_path / "words").write_bytes(compiled(words))
    lexicon = Lexicon(str(tmp_path / "words"))
    number = lambda w: int(lexicon.numbers(np.frombuffer(w, np.uint8).reshape(1, -1))[0])
    assert all(lexicon.output(number(w)).tolist() == ids for w, ids in words.items())
    assert all(number(w) == -1 for w in (b"", b"abcd", b"zz", b"\xc3"))


def test_shards_are_uniform_and_exact(spark, monkeypatch):
    monkeypatch.setattr(shards, "BLOCK_ROWS", 40)
    frame = spark.range(0, 1001, 1, 7)
    found = shards.uniform_shards(frame, 4).collect()
    slots = collections.defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert sorted(map(len, slots.values())) == [250, 250, 250, 251] and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r["row"]["id"] for r in found} == set(range(1001))
    first = [r["row"]["id"] for r in found if r["shard"] == 0]
    assert 400 < np.mean(first) < 600  # every input part is in every shard
    parts, blocks = np.array([5, 0, 7, 8]), np.array([10, 10])
    rows = [shards.matrix_row(parts, blocks, i, 3)[0] for i in range(4)]
    assert (np.sum(rows, axis=0) == blocks).all() and [int(r.sum()) for r in rows] == parts.tolist()
    large = [shards.draw(np.random.default_rng(i), 10**10, 10**10, 1000) for i in range(300)]
    assert abs(np.mean(large) - 500) < 5 and 10 < np.std(large) < 22


def test_short_questions_count_only_as_whole_sentences(spark, docs):
    items = spark.createDataFrame([(1, "True?"), (2, "Who painted the Mona Lisa?")], "item_id long, text string")
    clean = f"It is true that the river was high. {prose(30, 1)}"
    rows = docs([(1, clean), (2, f"{prose(9, 2)}\nWho painted the Mona Lisa?\n{prose(9, 3)}"), (3, "He who painted the Mona Lisa was old."), (4, f"{prose(9, 4)}. True.")])
    assert sorted((r["doc_id"], r["item_id"]) for r in decontaminate.leaks(rows, items).collect()) == [(2, 2), (4, 1)]
    assert {r["doc_id"] for r in decontaminate.without_leaks(rows, items).collect()} == {1, 3}


def test_texts_of_symbols_and_of_other_case_are_different_texts(docs):
    plain = prose(30, 41)
    rows = [(1, "☀ ☀ ☀"), (2, "→ + ="), (3, None), (4, " "), (5, "☀ ☀ ☀"), (6, plain), (7, plain.upper()), (8, plain.replace(" ", ", ")), (9, plain), (10, f"{plain} end")]
    found = {r["row"]["doc_id"]: (r["class_id"], r["n_links"]) for r in jaccard_join.classes(docs(rows)).collect()}
    assert found == {1: (1, 0), 2: (2, 0), 3: (3, 0), 4: (3, 0), 5: (1, 0)} | {i: (6, 3) for i in (6, 7, 8, 9, 10)}


def test_labels_are_the_best_for_any_scores():
    for seed in range(2000):
        scores = np.random.default_rng(seed).normal(0, language_id.SWITCH * (0.2 + seed % 5 / 4), (6, 3))
        paths = np.array(list(itertools.product(range(3), repeat=6)))
        values = scores[np.arange(6), paths].sum(axis=1) - language_id.SWITCH * (np.diff(paths) != 0).sum(axis=1)
        own = language_id.best_path(scores)
        assert scores[np.arange(6), own].sum() - language_id.SWITCH * (np.diff(own) != 0).sum() == pytest.approx(values.max())


def test_cut_examples_have_no_end():
    cut, whole = (Automaton(["0a" * 40] * 30, 10, longest=n) for n in (10, 100))
    assert cut.score("0a" * 5) < whole.score("0a" * 40) and max(cut.ends) < -3


def test_jobs_remove_their_own_tables_only(spark, docs):
    kept = staging.staged(docs([(1, "a")]), "kept")
    with staging.temporary(spark):
        inner = staging.staged(docs([(2, "b")]), "inner")
        with staging.temporary(spark):
            staging.staged(docs([(3, "c")]), "deeper")
        assert inner.count() == 1
        path = inner.inputFiles()[0]
    assert kept.count() == 1 and not os.path.exists(path.removeprefix("file://"))


def test_many_questions_are_joined_by_shuffle_with_the_same_result(spark, docs, monkeypatch):
    question = "A train leaves the old station with 120 people and after 3 stops another 120 people join Maria on board."
    items = spark.createDataFrame([(1, question), (2, prose(30, 5)), (3, "True?")], "item_id long, text string")
    rows = docs([(1, question), (2, f"{prose(90, 1)} {question.replace('120', '75')} {prose(90, 2)}"), (3, prose(60, 8))])
    small = sorted(map(repr, decontaminate.leaks(rows, items).collect()))
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", 0)
    assert sorted(map(repr, decontaminate.leaks(rows, items).collect())) == small and len(small) == 2
