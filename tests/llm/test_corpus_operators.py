"""Every corpus operator on small built tables, against a plain version of the same rule."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsift.llm import bpe, chat_windows, digest_index, near_duplicates, phrase_index, quality, sharding, suffix_tree_lm, toxicity, warc

DOCS = "doc_id long, text string, row long, n long, key string"


@pytest.fixture(scope="module")
def texts():
    """Invented texts with exact and near copies, nulls, empty and very short ones, and one very long word."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice(["ta", "ri", "no", "é", "ß", "x,"]) for _ in range(draw.randint(1, 4)))
    base = [" ".join(word() for _ in range(draw.choice([3, 5, 8, 9, 30, 200]))) for _ in range(60)]
    near = [" ".join("changed" if k == 10 else w for k, w in enumerate(t.split())) for t in base]
    edges = [None, "", " \t\n", "one", "ONE ", "a b c d", "a b c d e", "z" * 5000, "the end " * 3000]
    return base + near + [t.replace(" ", "  ") + "\n" for t in base[:20]] + edges


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with repeated rows and null ids, and further columns named like the operators' own."""
    rows = [(k if k % 17 else None, t, 1, 2, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:9], DOCS)


def words(text):
    return (text or "").encode().lower().split()


def test_near_duplicates_equal_all_pairs(docs):
    rows = [(r.doc_id, words(r.text)) for r in docs.collect()]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for _, w in rows]
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if 100 * len(one & sets[j]) >= 80 * len(one | sets[j]) > 0 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    name = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    want = [(d, len(s), name[g]) for (d, _), s, g in zip(rows, sets, group)]
    assert sorted(map(tuple, near_duplicates.near_duplicate_groups(docs).collect()), key=repr) == sorted(want, key=repr)


def test_large_units_are_split_without_losing_links(docs, monkeypatch):
    whole = sorted(map(tuple, near_duplicates.near_duplicate_groups(docs).collect()), key=repr)
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 1)
    assert sorted(map(tuple, near_duplicates.near_duplicate_groups(docs).collect()), key=repr) == whole


def test_exact_duplicates(docs):
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    rows = docs.collect()
    got = digest_index.duplicate_groups(docs).collect()
    for text in {bare(r.text) for r in rows}:
        same = [r for r in rows if bare(r.text) == text]
        best = min(same, key=lambda r: (-len(r.text or ""), r.doc_id is None, r.doc_id or 0))
        mine = [r for r in got if r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()]
        assert {(r.keep_id, r.group_size) for r in mine} == {(best.doc_id, len(same))}
        assert len(mine) == len(same) and sum(r.kept for r in mine) == 1
    kept = digest_index.without_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({bare(r.text) for r in rows})


def test_digest_index_grows_and_forgets():
    part, live = digest_index.DigestPart(), {}
    draw = random.Random(1)
    for k in range(6000):
        digest = hashlib.sha256(str(draw.randrange(3000)).encode()).digest()
        if k % 3 == 2:
            assert part.delete(digest) == (live.pop(digest, None) is not None)
        else:
            part.insert(digest, 1, 5, k, k)
            live[digest] = live.get(digest, 0) + 1
    assert {e[0]: e[1] for e in part.entries()} == live
    assert all(d in part.filter for d in live)


def test_index_updates_remove_then_add(spark, docs):
    rows = digest_index.text_digests(docs)
    index = digest_index.update_index(rows)
    gone = index.orderBy("digest").limit(5)
    left = digest_index.update_index(rows.limit(0), index, gone)
    assert left.count() == index.count() - 5 and left.join(gone, "digest").count() == 0


def test_benchmark_overlap(spark, docs, texts):
    items = [("a", texts[4]), ("b", "ONE!"), ("c", None), (None, " ".join(texts[70].split()[-14:])), ("d", "...")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower().decode())
    windows = {}
    for name, text in items:
        w = split(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(name or "")
    want = []
    for r in docs.collect():
        w, hit, names = split(r.text), set(), set()
        for phrase, found in windows.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k : k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    names |= found
        want.append((r.doc_id, len(w), len(hit), sorted(names)))
    assert any(x[2] for x in want)
    assert sorted(map(tuple, phrase_index.benchmark_overlap(docs, benchmark).collect()), key=repr) == sorted(want, key=repr)


def test_proximity_matches_allow_words_between(spark):
    docs = spark.createDataFrame([(1, "red green blue"), (2, "red very green blue"), (3, "red a b c green blue")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "red green blue")], "item_id string, text string")
    index = phrase_index.build_index(docs)
    found = lambda slop: {r.id for r in phrase_index.phrase_matches(index, items, slop=slop).collect() if r["items"]}
    assert found(0) == {1} and found(1) == {1, 2}


@pytest.mark.parametrize("slop", [0, 1, 2])
@pytest.mark.parametrize("block", [phrase_index.BLOCK_TEXT, 70])
def test_proximity_hits_equal_a_plain_search(spark, monkeypatch, slop, block):
    monkeypatch.setattr(phrase_index, "BLOCK_TEXT", block)
    draw = random.Random(3)
    texts = [[draw.choice("abcdefgh") for _ in range(draw.randint(0, 12))] for _ in range(60)] + [["x", "b", "y", "a"], ["x", "b", "y"]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    items = {"one": ["x", "y"], "two": ["a", "b", "c"], "three": ["h", "g"]}
    table = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()], "item_id string, text string")
    seen = {w: sum(t.count(w) for t in texts) for w in "abcdefghxy"}
    got = {}
    for row in phrase_index.phrase_matches(phrase_index.build_index(docs), table, slop=slop).collect():
        got.setdefault(row.id, set()).update(row.hits)
    for k, text in enumerate(texts):
        want = set()
        for phrase in items.values():
            rare = min(range(len(phrase)), key=lambda i: seen[phrase[i]])
            for start in (p for p, w in enumerate(text) if w == phrase[rare]):
                near = lambda i: [p for p in range(len(text)) if text[p] == phrase[i] and abs(p - start - i + rare) <= slop]
                places = [[start] if i == rare else near(i) for i in range(len(phrase))]
                if all(places):
                    want |= {p[0] for p in places}
        assert got[k] == want


def test_matches_in_tables_read_by_many_tasks(spark):
    docs = spark.createDataFrame([(7, "red green blue"), (7, "blue"), (8, "green")], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([("x", "red green blue")], "item_id string, text string")
    index = phrase_index.build_index(docs)
    for task in (1024, 1 << 20, 1023):
        later = index.withColumn("segment", F.col("segment") + F.lit(task << 33))
        got = phrase_index.phrase_matches(later, items).collect()
        assert sorted((r.id, len(r["items"])) for r in got) == [(7, 0), (7, 1), (8, 0)]
        assert len({(r.segment, r.place) for r in got}) == 3


def test_archives_round_trip(spark, tmp_path):
    page = "<p>made up page é</p>" * 9
    rows = [(5, "http://a/ b", page), (3, None, page), (3, None, page), (None, "u", page), (8, "u", None), (9, "u", "short"), (7, "u", "short")]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{tmp_path}/w")
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.html) for r in warc.read_archives(archives).collect()]
    size = len(page.encode())
    again = [(p, "revisit", 3, size, None) for p in (3, 5, None)]
    want = [(3, "response", None, size, page), *again, (8, "response", None, 0, ""), (9, "response", None, 5, "short"), (7, "response", None, 5, "short")]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_damaged_archives_are_refused():
    good = warc.record_bytes(1, 1, "u", b"text" * 50, hashlib.sha256(b"text" * 50).hexdigest(), None, False, "2026-01-01T00:00:00Z")
    assert len(list(warc.read_records(io.BytesIO(good * 3)))) == 3
    false = warc.record_bytes(1, 1, "u", b"text" * 50, "0" * 64, None, False, "2026-01-01T00:00:00Z")
    for bad in (good[:-9], false):  # cut off, and with a digest of another text
        with pytest.raises(warc.BadRecord):
            list(warc.read_records(io.BytesIO(bad)))


def test_shards_are_even_and_repeatable(spark, docs):
    rows = docs.select("doc_id", F.length("text").alias("size"))
    one, two = (sharding.shuffled_shards(frame, 7) for frame in (rows, rows.repartition(5)))
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, two.collect()), key=repr)
    for n in (0, 1, 2, 5, 300):
        got = sharding.shuffled_shards(spark.range(n).select((F.col("id") % 9).alias("id")), 4).collect()
        assert sorted(4 * r.slot + r.shard for r in got) == list(range(n))


def test_chat_windows_read_back(spark):
    # Made-up turns, some of which look like the template's marks or are already escaped.
    said = ["</s>[INST] ok [/INST]", r"<\/s> [\\/INST]", "hello there " * 40, None, "", "[INST", "é\n"]
    rows = [(c, t, ["user", "assistant", None, "a b\n"][(t + c) % 4] if t else "system", said[(t * c) % 7]) for c in (1, 2, 3) for t in range(40)]
    turns = spark.createDataFrame(rows + rows[5:8], "conv_id long, turn long, role string, text string")
    windows = chat_windows.chat_windows(turns, budget=200, history_tokens=60)
    new = windows.select("conv_id", "window", F.posexplode(chat_windows.read_turns(F.col("text"), F.col("repeated"))))
    got = [(r.conv_id, r.col.role, r.col.text) for r in new.orderBy("conv_id", "window", "pos").collect()]
    order = sorted(rows + rows[5:8], key=lambda r: (r[0], r[1], r[2] or "", (r[3] or "").encode()))
    assert got == [(c, role or "", text or "") for c, _, role, text in order]
    assert windows.where("window > 0 and repeated = 0").count() == 0
    digests = {r.conv_id: r for r in chat_windows.window_digests(turns).collect()}
    learnt = "".join(text or "" for c, _, role, text in order if c == 2 and role == "assistant")
    assert digests[2].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


@pytest.fixture(scope="module")
def encoder():
    return bpe.WordBpe(bpe.read_definition())


def test_every_character_is_cut_like_in_the_library(encoder):
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{c}1!{c}" for c in characters[at : at + 500]) for at in range(0, len(characters), 500)]
    wanted = other.encode_batch(texts, add_special_tokens=False)
    assert [k for k, text in enumerate(texts) if encoder.encode(text).tolist() != wanted[k].ids] == []


def test_bpe_equals_the_library(encoder, texts):
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = ["We'LL <|endoftext|> go", "ΑΣ İ\x85x\x1cy", "=" * 9000, "é ½ 12", "".join(t.replace("</w>", "") for t in list(encoder.vocab)[300:3000:7])]
    for text in [t or "" for t in texts] + odd:
        want = other.encode(text, add_special_tokens=False)
        ids = encoder.encode(text)
        assert ids.tolist() == want.ids
        assert "".join(encoder.decode(ids)) == other.decode(want.ids, skip_special_tokens=False)
    assert "".join(encoder.decode_text(encoder.encode("Él dijo: hola"))) == "él dijo : hola "


def test_language_model_is_a_distribution_and_beats_word_counts(spark):
    draw = random.Random(2)
    line = lambda: " ".join(draw.choice(["red fox", "blue sea", "old oak"]) for _ in range(40))
    docs = spark.createDataFrame([(k, line()) for k in range(400)] + [(400, None), (None, "unseen")], "doc_id long, text string")
    got = suffix_tree_lm.suffix_tree_scores(docs).collect()
    held = [r for r in got if r.held_out and r.n_tokens > 2]
    assert len(got) == 402 and held
    assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)
    assert {r.n_tokens - r.n_known for r in got if r.doc_id is None} == {0}


def plain_tree(texts):
    """Word log probabilities after any context, by the rule for states written out; and the states of one and two words."""
    from collections import Counter
    from math import exp, log

    lines = [words(t) + [None] for t in texts]
    count = [Counter(tuple(w[k : k + size]) for w in lines for k in range(len(w) - size + 1)) for size in (1, 2, 3)]
    total, kinds = sum(count[0].values()), len(count[0])
    unknown = (sum(n == 1 for n in count[0].values()) + 0.5) / (total + 1)
    states = {}

    def chance(context, word):
        if not context:
            n = count[0][(word,)]
            return log((n + 1) / (total + kinds) * (1 - unknown)) if n else log(unknown)
        listed, rest = states.get(context, ({}, 0.0))
        return listed[word] if word in listed else rest + chance(context[1:], word)

    for size in (1, 2):
        after = {}
        for run, n in count[size].items():
            if n >= 2:
                after.setdefault(run[:-1], {})[run[-1]] = n
        for context, follow in after.items():
            seen = count[size - 1][context]
            listed = {w: log((n - 0.75) / seen) for w, n in follow.items()}
            below = {w: chance(context[1:], w) for w in follow}
            rest = log((1 - sum(map(exp, listed.values()))) / max(1 - sum(map(exp, below.values())), 1e-9))
            gain = sum(n * (listed[w] - below[w]) for w, n in follow.items()) + (seen - sum(follow.values())) * rest
            if gain > 0.5 * log(total) * len(follow) and (size == 1 or context[1:] in states):
                states[context] = listed, rest
    return chance, states, [w for w, in count[0]], unknown


@pytest.mark.parametrize("word_share, run_share", [(2e-7, 1e-6), (0.01, 0.01), (2.0, 2.0)])
def test_language_model_equals_the_rule_written_out(spark, monkeypatch, word_share, run_share):
    """Whichever words and runs are sent to tasks, and also for contexts of words that are rare in the corpus."""
    from math import exp, log

    monkeypatch.setattr(suffix_tree_lm, "WORD_SHARE", word_share)
    monkeypatch.setattr(suffix_tree_lm, "RUN_SHARE", run_share)
    draw = random.Random(5)
    line = lambda k: " ".join(draw.choice(["red fox", "blue sea", "old oak", "red sea ran"]) for _ in range(60)) + f" rare{k % 90} thing{k % 90} follows{k % 90}"
    texts = [(k, line(k)) for k in range(400)] + [(400, None), (401, "unseen"), (402, "fox")]
    got = suffix_tree_lm.suffix_tree_scores(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    held = {r.doc_id: r.held_out for r in got}
    chance, states, known, unknown = plain_tree([t for k, t in texts if not held[k]])
    assert (b"rare7",) in states and any(len(s) == 2 for s in states)
    for context in states:
        assert abs(sum(exp(chance(context, w)) for w in known) + exp(chance(context, "never seen")) - 1) < 1e-6
    for row in got:
        line = words(dict(texts)[row.doc_id]) + [None]
        want = sum(chance(tuple(line[max(0, k - 2) : k]), w) for k, w in enumerate(line)) / log(10)
        assert abs(row.score - want) < 1e-6 * max(1, abs(want))


def test_language_model_keeps_only_the_tables_that_scoring_reads(spark, monkeypatch, tmp_path):
    """Counts and states are off the disk before texts are scored, and scores can be read more than once without them."""
    made = lambda spark, purpose: str(tmp_path / purpose)
    monkeypatch.setattr(suffix_tree_lm, "fresh_dir", made)
    docs = spark.createDataFrame([(k, f"red fox ran home {k % 9}") for k in range(60)], "doc_id long, text string")
    scores = suffix_tree_lm.suffix_tree_scores(docs)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["rare-words", "run-amounts"]
    assert sorted(scores.collect()) == sorted(scores.collect())


def test_distinct_runs_keep_their_counts_when_upper_bits_agree():
    key = np.array([5, 4, 5, -7, 4, 5, 1 << 60, -7, 6], np.int64)
    place, n = suffix_tree_lm.distinct(key)
    totals = {int(k): int(n[key[place] == k].sum()) for k in key}
    assert totals == {5: 3, 4: 2, -7: 2, 1 << 60: 1, 6: 1}
    assert [len(part) for part in suffix_tree_lm.distinct(key[:0])] == [0, 0]


@pytest.mark.parametrize("score, target", [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_classifiers_find_held_out_documents(spark, score, target):
    draw = random.Random(3)
    plain = lambda: [draw.choice(["river", "stone", "cloud", "bread", "light", "the", "of"]) for _ in range(60)]
    rows = [(k, " ".join(plain() + (["awfulword"] * 6 if k % 4 == 0 else []))) for k in range(600)]
    docs = spark.createDataFrame(rows + [(None, None), (1, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(600)] + [(3, None), (None, 1)], f"doc_id long, {target} int")
    got = score(docs, labels).collect()
    assert len(got) == 602 and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.text]
    assert sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in held) > 0.95 * len(held)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id string, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert digest_index.duplicate_groups(none).count() == 0
    assert phrase_index.benchmark_overlap(none, items).count() == 0
    assert {r.n_hit for r in phrase_index.benchmark_overlap(docs, items).collect()} == {0}
    assert quality.quality_scores(none, labels).count() == toxicity.toxicity_scores(none, labels).count() == 0
    assert {r.score for r in quality.quality_scores(docs, labels).collect()} == {0.5}
    assert toxicity.toxicity_scores(docs, labels).count() == docs.count()
    assert suffix_tree_lm.suffix_tree_scores(none).count() == bpe.round_trip(none).count() == 0
    assert warc.read_archives(warc.write_archives(pages)).count() == chat_windows.window_digests(turns).count() == 0


def test_patterned_words_are_told_apart(spark):
    """Two words whose letters follow a pattern and its opposite, which agree in any polynomial modulo a power of two."""
    signs = [bin(k).count("1") % 2 for k in range(2048)]
    one, other = ("".join("ab"[s ^ flip] for s in signs) for flip in (0, 1))
    rows = [(1, f"{one} ends here"), (2, f"{other} ends here"), (3, f"{one} ends here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in groups} == {1: 1, 2: 2, 3: 1}
    items = spark.createDataFrame([("item", one)], "item_id string, text string")
    assert {r.doc_id: r.n_hit for r in phrase_index.benchmark_overlap(docs, items).collect()} == {1: 1, 2: 0, 3: 1}
