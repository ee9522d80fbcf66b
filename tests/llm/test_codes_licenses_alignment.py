"""Vector codes, license scans and token alignment against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest

from logsift.llm import license_scan, token_alignment, vector_codes


def plain_codes(points, parts, entries, rounds):
    """Lloyd's algorithm by all distances: codes, errors and codebooks."""
    cut = points.reshape(len(points), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distance = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = distance.argmin(axis=2)
        if step == rounds:
            return codes.tolist(), distance.min(axis=2).sum(axis=1).tolist(), books
        for part in range(parts):
            for entry in set(codes[:, part].tolist()):
                mine = cut[codes[:, part] == entry, part]
                books[part, entry] = mine.sum(axis=0) // len(mine)


@pytest.mark.parametrize("spread", [0.002, 1.0, 50.0])
def test_vector_codes_equal_all_distances(spark, spread):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 12))
    vectors = centres[draw.integers(0, 6, 700)] * spread + draw.normal(size=(700, 12)) * draw.choice([0.01, 1], (700, 1))
    vectors[300:340] = vectors[7]  # copies and ties
    rows = [(k, v.tolist(), k % 3 or None, 9) for k, v in enumerate(vectors)]
    odd = [(-9, None, 1, 0), (-8, [], 1, 0), (-7, [1.0] * 11 + [None], 1, 0), (-6, [float("nan")] * 12, 1, 0), (-5, [float("inf")] * 12, 2, 0), (-4, [1.0], 1, 0), (-3, [1e30] * 12, 1, 0)]
    table = spark.createDataFrame(odd + rows[::-1], "vec_id long, embedding array<double>, label int, error int").repartition(3)
    got = sorted(vector_codes.compressed_vectors(table, parts=3, entries=20, rounds=4).collect())
    codes, errors, books = plain_codes(np.floor(vectors * 1024).astype(np.int64), 3, 20, 4)
    by_label = Counter()
    for (_, _, label, _), error in zip(rows, errors):
        by_label[label] += error
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in got] == [(k, c, e, by_label[rows[k][2]]) for k, (c, e) in enumerate(zip(codes, errors))]
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(",".join(map(str, books.reshape(-1))).encode()).hexdigest()}


def test_far_vectors_are_coded_without_distances():
    points = np.repeat(np.array([[0, 0], [9000, 9000]]), 500, axis=0)
    tree = vector_codes.Tree(points, 4)
    entries = vector_codes.entry_tree(np.array([[1, 1], [9001, 9001], [500000, 0]]))
    chosen, sizes, sums = vector_codes.nearest(tree, entries)
    assert chosen.tolist() == [0] * 500 + [1] * 500
    assert sizes[:3].tolist() == [500, 500, 0] and sums[1].tolist() == [4500000, 4500000]


def test_vector_codes_of_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 2.0], "a"), (1, [0.5, 2.0], "a")], "vec_id long, embedding array<float>, label string")
    got = vector_codes.compressed_vectors(table, parts=2, entries=256).collect()
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in got] == [(1, [0, 0], 0, 0)] * 2
    assert vector_codes.compressed_vectors(table.limit(0)).collect() == []


# Made-up texts that name licenses, some with words put in or left out.
PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files (the 'Software'), to deal in the Software without restriction"
)
LICENSED = [
    (1, "Under the GNU General Public\nLicense, version 3. The GNU general  public license!"),
    (2, "apache LICENSE mit License apache license cc by cc-by cc by"),
    (3, PERMISSION),
    (4, PERMISSION.replace("free of charge", "for free and of no charge")),
    (5, PERMISSION[:60]),
    (6, "Gnu general public"),
    (7, "mıt license, MİT license, cc éby, xcc by"),
    (8, None),
    (9, ""),
    (10, "word " * 30000 + "Apache License"),
    (2, "mit license"),
]


def test_license_labels(spark):
    rows = [(*row, 5, "x") for row in LICENSED]
    got = license_scan.license_labels(spark.createDataFrame(rows + rows[:1] * 3, "doc_id long, text string, n_words int, label string")).collect()
    want = []
    for doc_id, text in LICENSED + LICENSED[:1] * 3:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [
            (at, name.label) for name in license_scan.NAMES for at in range(len(words)) if words[at : at + len(name.text.split())] == name.text.split()
        ]
        want.append((doc_id, len(words), len(found), min(found)[0] if found else None, max(found)[0] if found else None, ",".join(sorted({l for _, l in found}))))
    assert sorted((tuple(r)[:6] for r in got), key=repr) == sorted(want, key=repr)
    labels = {r.doc_id: (r.labels, r.score) for r in got if r.doc_id != 2}
    assert labels[1] == ("gpl,gpl-3.0", 1.0) and labels[3][0] == labels[4][0] == "mit"
    assert labels[3][1] > labels[4][1] >= 0.75 > labels[5][1] > 0
    assert labels[8] == labels[9] == labels[7] == ("", 0.0)


def test_license_labels_of_no_documents(spark):
    assert license_scan.license_labels(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def plain_groups(a_sizes, b_sizes):
    a_cuts, b_cuts = np.cumsum(a_sizes), np.cumsum(b_sizes)
    common = np.intersect1d(a_cuts, b_cuts)
    return common[np.searchsorted(common, a_cuts)] - 1, common[np.searchsorted(common, b_cuts)] - 1


def test_groups_of_overlapping_tokens():
    draw = np.random.default_rng(2)
    for _ in range(200):
        a = draw.integers(1, 5, draw.integers(1, 60))
        b = draw.integers(1, 5, 300)
        b = b[: np.searchsorted(np.cumsum(b), a.sum()) + 1]
        b[-1] -= b.sum() - a.sum()
        ours = token_alignment.group_ends(np.cumsum(a) - 1, np.cumsum(b) - 1)
        assert [x.tolist() for x in ours] == [x.tolist() for x in plain_groups(a, b)]
    # A chain in which no two tokens end together but the last ones.
    a, b = np.append(np.full(5000, 2), 1), np.append(1, np.full(5000, 2))
    assert set(np.concatenate(token_alignment.group_ends(np.cumsum(a) - 1, np.cumsum(b) - 1)).tolist()) == {10000}


TOKENIZED = ["The unbelievable cat.", "the  cat\n sat ", None, "", " ", "a▁b", "naïve 東京 😀<|endoftext|><s><0x0A>", "cat " * 300 + "x" * 2000, "The unbelievable cat.", "one end "]


@pytest.mark.parametrize("share, piece", [(2e-6, 1 << 19), (0.05, 16)])
def test_token_alignment(spark, monkeypatch, share, piece):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_alignment, "PAIR_SHARE", share)  # 0.05: most pairs are joined
    monkeypatch.setattr(token_alignment.pieces, "__defaults__", (piece,))
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    held = token_alignment.TokenizerPair(folder)
    docs, links = [], Counter()
    for text in TOKENIZED:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        sides = [(a, held.a_bytes), (b, held.b_bytes)]
        if not text or any(b"".join(table[i] for i in ids) != f" {text}".encode() for ids, table in sides):
            docs.append(None)
            continue
        groups = {}
        for side, (ids, ends) in enumerate(zip((a, b), plain_groups(*([len(table[i]) for i in ids] for ids, table in sides)))):
            for i, end in zip(ids, ends.tolist()):
                groups.setdefault(end, ([], []))[side].append(i)
        docs.append((len(a), len(b), list(groups.values())))
        links.update((one[-1], other[-1]) for one, other in groups.values())
    want = []
    for number, found in enumerate(docs):
        if found is None:
            want.append((number, 0, 0, 0, 0, 0, 0, ""))
            continue
        pairs = [(one[-1], other[-1]) for one, other in found[2]]
        best = sum(links[p] == max(n for q, n in links.items() if q[1] == p[1]) for p in pairs)
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in found[2])
        want.append((number, *found[:2], len(pairs), len(pairs), best, sum(links[p] for p in pairs), hashlib.sha256(written.encode()).hexdigest()))
    table = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TOKENIZED)], "doc_id long, text string, n_a int").repartition(3)
    assert sorted(map(tuple, token_alignment.token_alignment(table).collect())) == want
    assert docs[5] is None and docs[4] is not None
    assert token_alignment.token_alignment(table.limit(0)).collect() == []
