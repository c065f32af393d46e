"""Vector codes, fingerprints and manifests against plain Python, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from paylake.llm import jobs, merkle, simhashes, vector_codes

WORDS = [a + b for a in "ba ke Li mo nu ra SE ti vo xé".split() for b in "dan fel gor his jum pox".split()]


def prose(seed: int, size: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(WORDS) for _ in range(size)]


# --- vector codes


def plain_codes(rows, parts, entries, rounds):
    """(vec_id, code, error, label error, digest) by comparing every part with every entry."""
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[k * width : (k + 1) * width] for k in range(parts)]
    books = [list(side) for side in zip(*[cut(v) for _, v, _ in kept[:entries]], strict=True)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda part, book: min(range(len(book)), key=lambda k: (away(part, book[k]), k))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for _, v, _ in kept:
                members[nearest(cut(v)[p], book)].append(cut(v)[p])
            books[p] = [[sum(c) // len(c) for c in zip(*m, strict=True)] if m else old for m, old in zip(members, book, strict=True)]
    out, by_label = [], {}
    for i, v, label in kept:
        code = [nearest(part, book) for part, book in zip(cut(v), books, strict=True)]
        error = sum(away(part, book[k]) for part, book, k in zip(cut(v), books, code, strict=True))
        by_label[label] = by_label.get(label, 0) + error
        out.append((i, "".join(f"{k:02x}" for k in code), error, label))
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return sorted((i, code, error, by_label[label], digest) for i, code, error, label in out)


@pytest.mark.parametrize("entries", [5, 40])
def test_vector_codes_equal_comparing_everything(spark, entries):
    draw = random.Random(3)
    centres = [[draw.gauss(0, 0.2) for _ in range(8)] for _ in range(6)]
    rows = [(k, [float(np.float32(x + draw.gauss(0, 0.01 * (k % 4)))) for x in draw.choice(centres)], draw.choice([None, 1, 2]))
            for k in range(300)]
    # one vector very often, and vectors that can't be used
    rows += [(1000 + k, [0.125] * 8, 7) for k in range(150)]
    rows += [(-1, None, 1), (-2, [0.5] * 7 + [None], 1), (-3, [math.nan] * 8, None), (-4, [math.inf] + [0.0] * 7, 2)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, code string")
    got = vector_codes.compress(vectors.repartition(5), entries=entries, rounds=3).collect()
    assert sorted(map(tuple, got)) == plain_codes(rows, 4, entries, 3)


def test_cover_tree_nodes_hold_what_they_cover():
    points = np.random.default_rng(1).integers(-500, 500, (900, 3))
    tree = vector_codes.cover_tree(points, 8)
    for first, last, below, end, radius in tree.nodes:
        far = ((points[tree.order[first:last]] - points[tree.order[first]]) ** 2).sum(axis=1)
        assert far.max() == radius
        if end > below:
            inner = tree.nodes[below:end]
            assert (inner[:, 4] * 4 <= radius).all()
            assert inner[0, 0] == first and inner[-1, 1] == last and (inner[1:, 0] == inner[:-1, 1]).all()
    # points far from all but one entry go there as whole nodes
    runs = list(vector_codes.assign(tree, points, np.array([[0, 0, 0], [90_000, 0, 0]])))
    assert [len(first) for first, _, _ in runs] == [1, 0]


def test_vectors_of_odd_size(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert vector_codes.compress(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, [1e30, -1e30, 1.0], None), (2, [0.0, 0.0, 1.0], 3), (3, [1.0], 3), (2, [0.0, 0.0, 1.0], 3)]
    got = vector_codes.compress(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id, r.error) for r in got) == [(1, 0), (2, 0), (2, 0)]


# --- fingerprints


def plain_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[k : k + 4] for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(run), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], radius: int) -> dict[int, int]:
    top = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and top[a] != top[b]:
                    top[a] = top[b] = min(top[a], top[b])
                    changed = True
    return top


def test_near_duplicates_match_all_pairs(spark):
    texts = {0: None, 1: "", 2: " \n", 3: "One", 4: "one", 5: "a b\tc", 6: "A  b c", 7: "x y z \x1c w q", 8: " ".join(prose(1, 70_000))}
    for base in range(4):
        words = prose(10 + base, 300)
        for k in range(12):
            near = list(words)
            for j in range(k % 5):
                near[(37 * j + k) % 300] = "changed"
            texts[100 * (base + 1) + k] = " ".join(near)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, bits string").repartition(4)
    got = {r.doc_id: r for r in simhashes.near_duplicates(docs).collect()}
    prints = {i: plain_print(t) for i, t in texts.items()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints, 4)


@pytest.mark.parametrize("radius", [1, 3, 4])
def test_masks_leave_any_few_bits_out(radius):
    draw = random.Random(radius)
    masks = simhashes.covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for _ in range(3000):
        bits = sum(1 << b for b in draw.sample(range(64), radius))
        assert any(not mask & bits for mask in masks)


@pytest.mark.parametrize("radius", [3, 4])
@pytest.mark.parametrize("crowd", [2, 5000])
def test_crowded_masks_lose_no_link(spark, radius, crowd):
    draw = random.Random(5)
    prints = {}
    for k in range(60):
        start = draw.getrandbits(64) if k % 20 == 0 else prints[draw.randrange(k - k % 20, k)]
        while k not in prints or list(prints.values()).count(prints[k]) > 1:
            prints[k] = start ^ sum(1 << b for b in draw.sample(range(64), draw.choice([1, radius, radius + 1])))
    rows = spark.createDataFrame([(i, simhashes.signed(p)) for i, p in prints.items()], "id long, bits long")
    from paylake.session import work_folder

    links = simhashes.near_links(rows, work_folder(spark, "test"), radius, crowd).collect()
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= radius or crowd > 2 for r in links)
    top = {i: i for i in prints}
    for _ in prints:
        for r in links:
            top[r.a] = top[r.b] = min(top[r.a], top[r.b])
    assert top == plain_components(prints, radius)


def test_rows_without_an_id_get_a_fingerprint(spark):
    rows = [(None, "all alone here"), (None, "some words in common"), (7, "some words in common"), (7, "some words in common")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.component_id) for r in simhashes.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, None), (None, 7), (7, 7), (7, 7)], key=str)
    assert simhashes.near_duplicates(docs.limit(0)).collect() == []


# --- manifests


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each hash the siblings before and after it on the way up."""
    ways, at, level = [[] for _ in hashes], list(range(len(hashes))), hashes
    while len(level) > 1:
        for way, place in zip(ways, at, strict=True):
            way.append((level[place - 1], "") if place % 2 else ("", "".join(level[place + 1 : place + 2])))
        level = [sha(*level[k : k + 2]) for k in range(0, len(level), 2)]
        at = [place // 2 for place in at]
    return level[0], ways


def plain_leaf(*values) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rows = [(k, ("é" * k) if k % 9 else None, "hot" if k % 3 else f"g{k % 8}" if k % 8 else None) for k in range(90)]
    rows += [(500, "alone", "ä"), (None, "no key", "hot"), (501, "x" * 200_000, "")]
    table = spark.createDataFrame([(*r, "own") for r in rows], "id long, text string, part string, leaf string").repartition(4)
    got = merkle.manifest(table, ["id", "text"], "id", "part", {"length": F.length("text")}).collect()
    groups = {}
    for i, text, part in rows:
        groups.setdefault(part, []).append((i is not None, i or 0, plain_leaf(i, text), i))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for _, _, leaf, _ in sorted(groups[g])]) for g in order}
    root, ways = plain_tree([trees[g][0] for g in order])
    want = {}
    for g, upper in zip(order, ways, strict=True):
        for (_, _, leaf, i), way in zip(sorted(groups[g]), trees[g][1], strict=True):
            want[i] = (leaf, trees[g][0], root, way + upper)
    assert {r.id: (r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got} == want
    assert len(got) == len(rows)
    assert {r.id: r.length for r in got} == {i: None if t is None else len(t) for i, t, _ in rows}


def test_manifest_of_few_rows(spark):
    schema = "id long, part string"
    one = merkle.manifest(spark.createDataFrame([(1, None)], schema), ["id"], "id", "part").first()
    assert one.leaf == one.subroot == one.root == plain_leaf(1) and one.proof == []
    twice = merkle.manifest(spark.createDataFrame([(1, "a")] * 2, schema), ["id"], "id", "part").collect()
    assert {r.root for r in twice} == {sha(plain_leaf(1), plain_leaf(1))} and len(twice) == 2
    assert merkle.manifest(spark.createDataFrame([], schema), ["id"], "id", "part").collect() == []


def test_changed_documents_fail_their_proof(spark, tables_small):
    from zlib import crc32

    got = jobs.proven_documents(spark, tables_small).collect()
    known = {r.doc_id: r.n_chars for r in jobs.table(spark, tables_small, "documents").select("doc_id", "n_chars").collect()}
    assert len(got) == len(known)
    assert all(r.verified == (crc32(str(r.doc_id).encode()) % 7 > 0 or known[r.doc_id] is None) for r in got)
