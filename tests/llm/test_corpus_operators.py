"""Corpus operators against plain versions of themselves. All texts, keys and labels are made up for these tests."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from opskpi.llm.components import connected_components
from opskpi.llm.contamination import find_test_passages, without_spans
from opskpi.llm.language import identify_language, learn_languages
from opskpi.llm.lines import line_keys, repeated_lines, within_edits, without_lines
from opskpi.llm.mixing import mix_sources, mixed_documents, permute, taken_words
from opskpi.llm.quality_model import learn_quality, quality_score
from opskpi.llm.quality_rules import judge_quality
from opskpi.llm.secrets import common_words, find_candidates, scan_secrets
from opskpi.llm.sharding import hilbert_index, read_shards, write_shards
from opskpi.llm.simhash import simhash_groups
from opskpi.llm.tokens import find_documents, ids_crc32, read_token_files, write_token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part int, before string, component string, found string"
RNG = random.Random(3)
WORDS = ["river", "stone", "Über", "maison", "ñandú", "green", "the", "of", "and", "walks", "7", "light.", "snow,"]
LONG = " ".join(RNG.choice(WORDS) for _ in range(30_000))
BASE = [" ".join(RNG.choice(WORDS) for _ in range(n)) for n in (3, 12, 60, 61, 200, 90)]
TEXTS = [*BASE, None, "", " \n\t ", BASE[3], BASE[4], BASE[4] + " end", "one", "###", LONG, "a b \x1c<|endoftext|> İΣ é.", BASE[2].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with further columns named like those that the operators use inside."""
    rows = [
        (i, t, ["en", "de", None][i % 3], [None, "b", "a", "a"][i % 4], None if t is None else len(t), 1, "x", "y", "z")
        for i, t in enumerate(TEXTS)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the folder of tokenizer files")
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_give_back_every_id(spark, docs, empty, tmp_path, name):
    from pathlib import Path

    from tokenizers import Tokenizer

    content = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    write_token_files(docs, f"{tmp_path}/t", content, 2)
    got = read_token_files(spark, f"{tmp_path}/t").withColumn("crc", ids_crc32(F.col("ids"))).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_str(content), 0
    assert len(got) == len(TEXTS)
    for row, text in zip(got, TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.crc == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert [r.doc_id for r in find_documents(spark, f"{tmp_path}/t", [3]).collect()] == [3]
    write_token_files(empty, f"{tmp_path}/none", content, 2)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_passages_are_found_like_by_search(spark, docs, empty, monkeypatch):
    items = [("1", " ".join(BASE[4].split()[20:34])), ("2", "One"), ("3", None), ("4", "..."), ("5", BASE[5].upper()), (None, "snow river")]
    table = spark.createDataFrame(items, "item_id string, text string")
    norm = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        words = norm(text)
        for i in range(max(0, len(words) - 9) or bool(words)):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    once = {r.doc_id: r.found for r in find_test_passages(docs, table).collect()}
    for i, text in enumerate(TEXTS):
        words, hit, found = norm(text), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if tuple(words[at : at + n]) in windows:
                    hit |= set(range(at, at + n))
                    found |= windows[tuple(words[at : at + n])]
        assert once[i].n_words == len(words) and once[i]["items"] == sorted(found - {None})
        assert {w for s in once[i].spans for w in range(s.first, s.end)} == hit
    monkeypatch.setattr("opskpi.llm.contamination.MAX_TABLE_WORDS", 5)
    assert {r.doc_id: r.found for r in find_test_passages(docs, table).collect()} == once
    assert find_test_passages(docs, table.limit(0)).where("size(found.spans) > 0").count() == 0
    assert find_test_passages(empty, table).count() == 0
    cut = find_test_passages(docs, table).withColumn("text", without_spans(F.col("text"), F.col("found.spans")))
    assert find_test_passages(cut, table.where("item_id = '5'")).where("size(found.spans) > 0").count() == 0


def test_quality_counts_equal_plain_ones(docs, empty):
    for row in judge_quality(docs).collect():
        text = TEXTS[row.doc_id] or ""
        words = plain_words(text)
        times = Counter(zip(words, words[1:], words[2:]))
        hit = {i + k for i in range(len(words) - 2) if times[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if plain_words(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(hit) > 50 * len(words)) and not (row.base_failed and row.kept)
    assert judge_quality(empty).count() == 0


def test_simhash_groups_equal_all_pairs(docs, empty):
    prints = []
    for text in TEXTS:
        words = plain_words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, b in itertools.combinations(range(len(TEXTS)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in range(len(TEXTS))}
    assert simhash_groups(empty).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 199: 199, 200: 199}


def test_edit_distance_and_keys():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            before, row = row, [i + 1]
            for j, y in enumerate(b):
                row.append(min(before[j + 1] + 1, row[-1] + 1, before[j] + (x != y)))
        return row[-1]

    for _ in range(4000):
        a, b = ("".join(RNG.choice("ab") for _ in range(RNG.randint(0, 9))) for _ in range(2))
        for edits in (1, 2, 3):
            assert within_edits(a, b, edits) == (distance(a, b) <= edits)
            if distance(a, b) <= edits < min(len(a), len(b)):
                assert line_keys(a, edits) & line_keys(b, edits)


def test_repeated_lines_go_and_first_ones_stay(spark, empty, monkeypatch):
    line = "The quick brown fox jumps over the lazy dog number "
    texts = [f"{line}1\nshort\nshort", f"own words of the second text\n{line}22", None, "", f"{line}1\n{line}1", "own words of another text, quite long"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {0: [2], 1: [1], 2: [], 3: [], 4: [0, 1], 5: []}
    found = repeated_lines(docs)
    assert {r.doc_id: r.repeated for r in found.collect()} == expected
    assert {r.doc_id: r.text for r in without_lines(docs, found).collect()}[1] == "own words of the second text"
    named_alike = without_lines(docs.withColumn("repeated", F.lit("x")), found).where("doc_id = 1").first()
    assert (named_alike.text, named_alike.repeated) == ("own words of the second text", "x")
    monkeypatch.setattr("opskpi.llm.lines.GROUP_LINES", 1)
    assert {r.doc_id: r.repeated for r in repeated_lines(docs).collect()} == expected
    assert repeated_lines(empty).count() == 0


def test_short_lines_repeat_only_equal_ones(spark):
    docs = spark.createDataFrame([(0, "Home\n\nAbout us"), (1, "Home\n\nHomes\nAbout us"), (2, "Hope\nHome")], "doc_id long, text string")
    assert {r.doc_id: r.repeated for r in repeated_lines(docs).collect()} == {0: [], 1: [0, 3], 2: [1]}


def test_shards_are_even_and_the_curve_has_no_jumps(spark, docs, empty, tmp_path):
    points = np.array(list(itertools.product(range(8), repeat=3)))
    assert (np.abs(np.diff(points[np.argsort(hilbert_index(points, 3))], axis=0)).sum(1) == 1).all()
    write_shards(docs, f"{tmp_path}/s", ["source", "lang", "n_chars"], 4)
    rows = read_shards(spark, f"{tmp_path}/s").select("shard", "slot", "doc_id").collect()
    sizes = Counter(r.shard for r in rows)
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS))) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}
    write_shards(empty, f"{tmp_path}/none", ["source", "lang", "n_chars"], 4)
    assert read_shards(spark, f"{tmp_path}/none").select("shard", "slot", *empty.columns).count() == 0


def test_shards_keep_columns_of_any_name(spark, docs, tmp_path):
    extra = {name: F.concat(F.lit(name), F.col("doc_id")) for name in ("first", "offset", "run", "cell", "n", "part")}
    write_shards(docs.withColumns(extra), f"{tmp_path}/s", ["source", "n_chars"], 3)
    rows = read_shards(spark, f"{tmp_path}/s").collect()
    assert len(rows) == len(TEXTS) and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in extra)


def test_the_mix_meets_its_targets(spark, docs, empty):
    assert sorted(permute(np.arange(37), np.full(37, 37), np.full(37, 5))) == list(range(37))
    shares, mix = mix_sources(docs, block_words=16)
    rows = taken_words(shares, mix).collect()
    assert all(r["size"] == len(plain_words(TEXTS[r.doc_id])) and r.taken <= 2 * r["size"] for r in rows)
    for number in {r.number for r in rows}:
        own = [r for r in rows if r.number == number]
        assert own[0].source_size == sum(r["size"] for r in own) and abs(sum(r.taken for r in own) - own[0].target) <= 16
    assert sum({r.number: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    mixed = mixed_documents(docs, mix).collect()
    assert sum(len(plain_words(r.text)) for r in mixed) == sum(r.taken for r in rows)
    assert mix_sources(empty)[1].count() == 0
    assert mixed_documents(empty, mix_sources(empty)[1]).count() == 0


def test_rows_with_the_same_id_are_mixed_one_by_one(spark):
    text = lambda word, n: " ".join(f"{word}{i}" for i in range(n))
    rows = [(1, text("a", 24), "s"), (1, text("a", 24), "s"), (1, text("b", 40), "s"), (1, text("c", 8), None), (1, None, "s"), (2, text("d", 30), "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    shares, mix = mix_sources(docs, block_words=8)
    taken = taken_words(shares, mix).collect()
    assert sorted(r["size"] for r in taken) == [0, 8, 24, 24, 30, 40]
    words = Counter(w for r in mixed_documents(docs, mix).collect() for w in r.text.split())
    assert words.total() == sum(r.taken for r in taken)
    expected = Counter()
    for r in taken:
        expected["abcd"[[24, 40, 8, 30].index(r["size"])] if r["size"] else ""] += r.taken
    by_text = Counter()
    for word, n in words.items():
        by_text[word[0]] += n
    assert +expected == by_text


def test_languages_are_told_apart(spark, empty):
    english, german = ["the", "with", "and", "this", "then", "when"], ["und", "der", "nicht", "sich", "auch", "durch"]
    rows = [(i, " ".join(RNG.choice(w) for _ in range(40)), l) for i in range(60) for w, l in [((english, german)[i % 2], ("en", "de")[i % 2])]]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = learn_languages(train)
    odd = spark.createDataFrame([(1, "Then THIS"), (2, "nicht durch"), (3, None), (4, ""), (5, "12 !"), (6, "x")], "i int, text string")
    got = {r.i: r.f for r in odd.select("i", identify_language(F.col("text"), filters, spark).alias("f")).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "und"] and got[6].lang_pred in ("en", "de")
    none = learn_languages(empty)
    assert odd.select(identify_language(F.col("text"), none, spark).alias("f")).where("f.lang_pred <> 'und'").count() == 0


def test_quality_is_learned_from_labels(spark, empty):
    good, bad = ["a calm report on rivers", "notes about old stones"], ["BUY!! NOW!!", "win $$$ win $$$"]
    rows = [(i, " ".join(RNG.choice((bad, good)[i % 2]) for _ in range(5))) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)] + [(900, None), (999, 1)], "doc_id long, quality int")
    model = learn_quality(docs, labels)
    got = {r.doc_id: r.s for r in docs.select("doc_id", quality_score(F.col("text"), model, spark).alias("s")).collect()}
    assert all((got[i] > 0.5) == (i % 2 == 1) for i in range(150, 200)) and 0 <= got[900] == got[901] <= 1
    assert not learn_quality(docs, labels.limit(0)).any()


def test_secrets_are_told_from_long_words(spark):
    key = lambda: "".join(RNG.choice("0123456789abcdef") for _ in range(32))
    text = lambda i: f'set token = "{key()}" here' if i % 2 else "the uncharacteristically long word stands here"
    docs = spark.createDataFrame([*((i, text(i)) for i in range(80)), (80, None), (81, "")], "doc_id long, text string")
    findings = find_candidates(docs.where("doc_id < 40")).withColumn("label", F.col("before").contains("token").cast("int"))
    found = scan_secrets(docs, findings, ["long", "characteristically"])
    assert sorted(r.doc_id for r in found.collect()) == list(range(1, 80, 2))
    assert scan_secrets(docs, findings.limit(0), []).count() == 80
    assert scan_secrets(docs, findings.where("label = 0"), []).count() == 80
    short = spark.createDataFrame([(1, "password=hunter2")], "doc_id long, text string")
    row = scan_secrets(short, findings.limit(0), []).first()
    assert (row.length, row.masked, row.sha256) == (7, "...", None)


def test_assigned_values_are_candidates(spark):
    # All credentials here are made up for the test.
    key, mixed = "04dbebab91ab85687d33eeaaf9ac699e1188f962", "wJalr/K7MDENG+bPxRfiCYmadeupKEY0"
    expected = {
        f"token={key}": [key],
        f"https://host.example/a?api_key={key}&page=2": [key],
        f"AWS_SECRET_ACCESS_KEY={mixed}==": [f"{mixed}=="],
        f"x={mixed}=\ny={key}": [f"{mixed}=", key],
        "DATABASE_MASTER_PASSWORD=hunter2": ["hunter2"],
        """{"password": "p@ss!9", "page": "2"}""": ["p@ss!9"],
        "secret: password=hunter2.": ["hunter2"],
        "a short=word, the password and no value": [],
        "DATABASE_URL=postgres://app:s3cr3tPw9@db.example:5432/x": ["s3cr3tPw9"],
        "see https://host.example:8080/a and mail me@host.example": [],
        "Bearer eyJhbGciOiJIUzI1.eyJzdWIiOiIxMjM0.c2lnbmF0dXJl-_x.": ["eyJhbGciOiJIUzI1.eyJzdWIiOiIxMjM0.c2lnbmF0dXJl-_x"],
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = find_candidates(docs).orderBy("doc_id", "place").collect()
    assert [[r.candidate for r in found if r.doc_id == i] for i in range(len(expected))] == list(expected.values())
    assert next(r.before for r in found if r.doc_id == 2) == "AWS_SECRET_ACCESS_KEY="


def test_common_words_are_those_of_all_texts(spark):
    words = [a + b + "word" for a in "abcdefgh" for b in "vwxyz"]
    docs = spark.createDataFrame([(w,) for w in words * 100] + [("rareword",)], "text string")
    assert common_words(docs, most=40) == words


def test_texts_in_other_languages_of_the_same_script_are_dropped(spark):
    known = [("morgen wasser garten", "de"), ("bonjour maison jardin", "fr")] * 10
    docs = [(i, text, lang) for i, (text, lang) in enumerate([*known, ("kylpy huvittaa syksy talvi morgen", None)])]
    kept = keep_known_languages(spark, spark.createDataFrame(docs, "doc_id long, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20))


@pytest.mark.parametrize("group_lines", [2000, 3])
def test_repeated_lines_equal_those_of_comparing_all_pairs(spark, monkeypatch, group_lines):
    monkeypatch.setattr("opskpi.llm.lines.GROUP_LINES", group_lines)
    bases = ["".join(RNG.choice("ab ") for _ in range(n)).strip() + "é" for n in (22, 25, 25, 40)]

    def changed(line):
        for _ in range(RNG.randint(0, 3)):
            at = RNG.randrange(len(line))
            line = line[:at] + RNG.choice(["", "x", line[at] + "b"]) + line[at + 1 :]
        return line

    texts = ["\n".join(changed(RNG.choice(bases)) for _ in range(RNG.randint(1, 6))) for _ in range(60)]
    lines = [(i, place, line) for i, text in enumerate(texts) for place, line in enumerate(text.split("\n"))]
    group = list(range(len(lines)))
    for a, b in itertools.combinations(range(len(lines)), 2):
        x, y = lines[a][2], lines[b][2]
        if x == y or min(len(x), len(y)) >= 20 and within_edits(x, y, 2):
            old, new = sorted((group[a], group[b]))[::-1]
            group = [new if g == old else g for g in group]
    expected = {i: [place for n, (j, place, _) in enumerate(lines) if i == j and group[n] != n] for i in range(len(texts))}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.repeated for r in repeated_lines(docs).collect()} == expected
