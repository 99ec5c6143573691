"""Periodic runs, the shingle join and the manifest against brute force. All texts are made up for the tests."""

import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import jaccard, manifest, periodic_runs
from shoplake.llm.common import WORD, text_slices

import pyarrow as pa

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, runs string, tree string, node string, place string"


def frame(spark, rows):
    """The last columns have names that the operators use themselves."""
    return spark.createDataFrame([(*row, "x", "x", "x", "x") for row in rows], SCHEMA)


def slow_runs(words, min_words, min_repeats):
    found = {}
    for p in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(min_words, min_repeats * p):
                found.setdefault((i, j + p - i), p)
            i = max(j, i + 1)
    return sorted((start, length, p) for (start, length), p in found.items())


@pytest.mark.parametrize("min_words, min_repeats", [(24, 3), (4, 2), (1, 3)])
def test_runs_equal_brute_force(min_words, min_repeats):
    random = np.random.default_rng(min_words)
    for _ in range(80):
        texts = []
        for _ in range(random.integers(1, 8)):
            words = random.integers(0, random.integers(1, 4), random.integers(0, 120))
            if random.random() < 0.6 and len(words):
                words = np.tile(words[:random.integers(1, 12)], 12)
                words[random.integers(0, len(words))] = 7
            texts.append(words)
        found = periodic_runs.find_runs(np.concatenate(texts), np.array([len(t) for t in texts]), min_words, min_repeats)
        assert [tuple(r) for r in found.tolist()] == [
            (i, *run) for i, t in enumerate(texts) for run in slow_runs(t.tolist(), min_words, min_repeats)]


def test_run_report(spark):
    texts = ["a b c " * 10, "x " * 30 + "é\x0b" + "y z " * 20, "no run here", None, "", " \n", "w w " * 24,
             "word " * 300_000, " ".join(map(str, range(40)))]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)] + [(None, texts[0], None, None, None)]
    found = {r.doc_id: r for r in periodic_runs.run_report(frame(spark, rows)).collect()}
    assert len(found) == len(rows)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for doc_id, text in [(r[0], r[1]) for r in rows if r[0] != 7]:
        words = re.findall(WORD, text or "")
        runs, row = slow_runs(words, 24, 3), found[doc_id]
        top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        repeated = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert (row.n_runs, row.runs_sha256) == (len(runs), digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)))
        assert row.collapsed_sha256 == digest(" ".join(w for i, w in enumerate(words) if i not in repeated))
        assert (row.start, row.length, row.period, row.exponent_milli) == (
            (*top, 1000 * top[1] // top[2]) if top else (None,) * 4)
    assert (found[7].length, found[7].period, found[7].collapsed_sha256) == (300_000, 1, digest("word"))
    assert periodic_runs.run_report(frame(spark, [])).collect() == []


def test_text_slices_keep_rows():
    texts = ["a" * n for n in (3, 0, 50, 4, 4, 4)] + [None, "b"]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    parts = [p["text"].to_pylist() for p in text_slices(batch, 10)]
    assert [t for p in parts for t in p] == texts
    assert all(len(p) == 1 or sum(len(t or "") for t in p) <= 10 for p in parts)


def slow_groups(rows, size, percent):
    sets = []
    for _, text in rows:
        words = re.findall(WORD, "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                parent[top(i)] = top(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[top(i)] = min(smallest.get(top(i), doc_id), doc_id)
    return {doc_id: (len(sets[i]), smallest[top(i)]) for i, (doc_id, _) in enumerate(rows)}


@pytest.mark.parametrize("size, percent", [(3, 90), (1, 60)])
def test_similar_groups_equal_brute_force(spark, size, percent):
    random = np.random.default_rng(size)
    texts = [None, "", " ", "One", "one", "one two", "ONE two", "two one", "É two", "é two", "x" * 100_000, "same " * 50_000]
    for length in (4, 9, 10, 19, 60, 200, 700):
        first = [f"w{n}" for n in random.integers(0, 300, length)]
        for changes in [0, 0, 1, 1, 2, 3, 5, 8, 13, 20, 30]:
            words = list(first)
            for at in random.integers(0, length, min(changes, length)):
                words[at] = f"n{random.integers(0, 50)}"
            texts.append(" ".join(words[random.integers(0, 2):]))
    # One crowd of variants, each a few words from the one before.
    words = [f"c{n}" for n in range(120)]
    for i in range(60):
        words[random.integers(0, 120)] = f"v{i}"
        texts.append(" ".join(words))
    rows = [(int(i), t) for i, t in zip(random.permutation(len(texts)), texts)]
    found = jaccard.similar_groups(frame(spark, [(*r, None, None, None) for r in rows]), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == slow_groups(rows, size, percent)
    assert len(found) == len(rows)


def test_similar_groups_of_nothing_and_of_rows_without_id(spark):
    assert jaccard.similar_groups(frame(spark, [])).collect() == []
    rows = [(None, "a b c d", None, None, None), (None, "a b c d", None, None, None), (5, "a b c d", None, None, None)]
    assert {tuple(r) for r in jaccard.similar_groups(frame(spark, rows)).collect()} == {(None, 2, 5), (5, 2, 5)}


def test_differing_shingles_fit_the_segments():
    """Two linked sets agree in two segments at least, whatever their sizes within a band or two."""
    random = np.random.default_rng(1)
    starts = jaccard.band_starts(90)
    for size in (1, 8, 19, 50, 333, 4000):
        a = random.integers(0, 1 << 63, size).astype(np.uint64)
        b = a[int(size * 0.1):]
        band = int(np.searchsorted(starts, len(a), "right")) - 1
        width = jaccard.segments(band, 90)
        assert np.count_nonzero(jaccard.sketch(a, width) == jaccard.sketch(b, width)) >= 2


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def slow_tree(digests):
    """The root, and each leaf's siblings from below."""
    proofs, nodes = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 2):
            run = nodes[i:i + 2]
            for k, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    proofs[leaf] += [d for j, (d, _) in enumerate(run) if j != k]
            above.append((H(*(d for d, _ in run)), [x for _, leaves in run for x in leaves]))
        nodes = above
    return nodes[0][0], proofs


@pytest.mark.parametrize("height", [12, 2])
def test_manifest_equals_plain_trees(spark, height):
    """Also with subtrees of four leaves, so that trees take several exchanges."""
    langs = ["en"] * 37 + [None] * 5 + ["é"] * 8 + ["z"] + [""] * 2
    rows = [(i * 7 % 53, f"text é {i}" if i % 5 else None, None if i % 3 else "web", lang, None if i % 4 == 0 else i)
            for i, lang in enumerate(langs)] + [(3, "same id", "a", "en", 1), (None, "x" * 100_000, None, "en", 2)]
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, more=0: H(*(field(v) for v in (r[0], r[2], r[3], None if r[4] is None else r[4] + more, r[1])))
    changed = lambda r: r[0] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0
    trees = {}
    for row in rows:
        trees.setdefault(row[3], []).append(row)
    order = sorted(trees, key=lambda lang: b"" if lang is None else b":" + lang.encode())
    subroots, expected = [], []
    for lang in order:
        own = sorted(trees[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        subroots.append(slow_tree([leaf(r) for r in own]))
        trees[lang] = own
    root, above = slow_tree([s for s, _ in subroots])
    for lang, (subroot, proofs), last in zip(order, subroots, above):
        expected += [(r[0], leaf(r), subroot, root, H(*proof, *last), not changed(r) or r[4] is None)
                     for r, proof in zip(trees[lang], proofs)]
    received = manifest.document_digest(F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1)
                                        .otherwise(F.col("n_chars")))
    found = manifest.manifest(frame(spark, rows), received, height).collect()
    key = lambda r: (str(r[0]), r[1])
    assert sorted([(*r[:5], r.verified) for r in found], key=key) == sorted(expected, key=key)
    assert all((r.folded_root == root) == r.verified for r in found)


def test_manifest_of_few_rows(spark):
    assert manifest.manifest(frame(spark, [])).collect() == []
    one = manifest.manifest(frame(spark, [(1, "a", None, "en", 1)])).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == H() and one.verified
