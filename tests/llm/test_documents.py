"""Document operators against brute force, on small made-up tables with odd rows."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shoplake.llm import exact_dedup, mixing, quality, simhash
from shoplake.llm.common import WORD, word_count
from shoplake.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, keep_id string, component string"
ASCII = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, texts, sources=("a",)):
    """Two more columns have names that the operators use themselves."""
    rows = [(i, t, sources[i % len(sources)], "mine", "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


TEXTS = ["One two three", "one TWO three", "É", "é", "", None, " ", "one two three ", "x" * 200_000, "X" * 200_000] + ["copy"] * 30


@pytest.mark.parametrize("digest", [F.md5, lambda text: F.length(text).cast("string")], ids=["md5", "colliding"])
@pytest.mark.parametrize("keep_largest", [False, True])
def test_exact_groups(spark, keep_largest, digest):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[(text or "").translate(ASCII)].append(i)
    rows = {r.doc_id: r for r in exact_dedup.exact_groups(documents(spark, TEXTS), keep_largest, digest).collect()}
    assert len(rows) == len(TEXTS)
    for text, ids in groups.items():
        keep = max(ids) if keep_largest else min(ids)
        for i in ids:
            assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (keep, len(ids), i == keep)
            assert rows[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_dropping_copies_keeps_columns(spark):
    frame = documents(spark, TEXTS).unionByName(spark.createDataFrame([(None, "no id", "a", "x", "y")], SCHEMA))
    for drop in (exact_dedup.drop_exact_copies, simhash.drop_near_copies):
        left = drop(frame)
        assert left.columns == frame.columns
        kept = {r.doc_id for r in left.collect()}
        assert {0, 2, 3, None} <= kept and len(kept & set(range(10, 40))) == 1
        assert drop(frame.limit(0)).count() == 0


def test_rows_that_share_an_id_are_judged_apart(spark):
    long = " ".join(f"w{i}" for i in range(300))
    texts = [(1, "a"), (2, "a"), (1, "unique"), (3, "twice"), (3, "twice"), (4, long), (5, long + " x"), (5, "own words here")]
    frame = spark.createDataFrame([(i, t, "s", "x", "y") for i, t in texts], SCHEMA)
    left = lambda df: sorted((r.doc_id, r.text[:6]) for r in df.collect())
    assert left(exact_dedup.drop_exact_copies(frame, keep_largest=True)) == [
        (1, "unique"), (2, "a"), (3, "twice"), (4, "w0 w1 "), (5, "own wo"), (5, "w0 w1 ")]
    assert left(simhash.drop_near_copies(frame.where("doc_id > 3"))) == [(4, "w0 w1 "), (5, "own wo")]


def slow_fingerprint(text, size):
    words = re.findall(WORD.encode(), (text or "").translate(ASCII).encode())
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    texts = [None, "", "a", "a b c", "a b c d", "A\tb\n\nc d e", "a b a b a b a b a b", "é È b c d e f"]
    rows = simhash.fingerprints(documents(spark, texts)).collect()
    assert [r.fingerprint % (1 << 64) for r in sorted(rows)] == [slow_fingerprint(t, 4) for t in texts]


@pytest.mark.parametrize("max_bits, crowded", [(4, 10_000), (4, 3), (3, 3), (0, 10_000)])
def test_near_links_reach_what_brute_force_reaches(spark, max_bits, crowded):
    random = np.random.default_rng(max_bits)
    centres = random.integers(0, 1 << 63, 12)
    points = {int(c) ^ sum(1 << int(b) for b in random.choice(63, random.integers(0, 6), replace=False))
              for c in centres for _ in range(15)}
    frame = spark.createDataFrame([(p,) for p in points], "fingerprint long")
    links = simhash.near_links(frame, max_bits, crowded=crowded)
    assert all((r.a ^ r.b).bit_count() <= max_bits for r in links.collect())
    found = {r.node: r.component for r in connected_components(links).collect()}
    parent = {p: p for p in points}

    def top(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a in points:
        for b in points:
            if (a ^ b).bit_count() <= max_bits:
                parent[top(a)] = top(b)
    groups = lambda label: {frozenset(p for p in points if label(p) == x) for x in {label(p) for p in points}}
    assert groups(top) == groups(lambda p: found.get(p, p))


@pytest.mark.parametrize("crowded", [10_000, 3])
def test_cells_are_not_broadcast(spark, crowded):
    """Spark takes dozens of cells per fingerprint for the size of the fingerprints: a broadcast would fill the driver."""
    frame = spark.createDataFrame([(i,) for i in range(50)], "fingerprint long")
    plan = simhash.near_links(frame, crowded=crowded)._jdf.queryExecution().executedPlan().toString()
    fanned_out = [line for line in plan.splitlines() if "Join [" in line and ("Inner" in line)]
    assert fanned_out and all("SortMergeJoin" in line for line in fanned_out)


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1300)] + [(5000, 5000)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    sizes = Counter(r.component for r in found)
    assert sorted(sizes.values()) == [300, 301]


def test_word_count(spark):
    texts = [None, "", " ", "\n", "a", " a", "a ", " a b ", "a  b", "a\tb", "a\n\nb\r\nc", " ", "a b c", "\n \n"]
    counted = documents(spark, texts).select("doc_id", word_count(F.col("text")).alias("n")).orderBy("doc_id").collect()
    assert [r.n for r in counted] == [len(re.findall(WORD, t or "")) for t in texts]


def test_mix_meets_targets(spark):
    texts = [" ".join(["w"] * (1 + i * 7 % 40)) for i in range(3000)] + [None, ""]
    frame = documents(spark, texts, ["b", "a", None, "a", "é", "a"])
    rows = mixing.mix_plan(frame).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_plan(frame.repartition(7)).collect()))
    sizes, taken, targets = Counter(), Counter(), {}
    source = {r.doc_id: r.source for r in frame.collect()}
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size) and len(r.shards) * r.size == r.taken
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
    left, open_ = 1.5 * sum(sizes.values()), dict(zip(["a", "b", "é", None], [5, 2, 1, 5]))
    expected = {}
    while open_:
        unit = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * unit > 2 * sizes[s]]
        for s in full or list(open_):
            expected[s] = 2 * sizes[s] if full else open_[s] * unit
            del open_[s]
        left = 1.5 * sum(sizes.values()) - sum(expected.values())
    for s in sizes:
        assert targets[s] == pytest.approx(expected[s])
        assert taken[s] == pytest.approx(targets[s], rel=0.01)
    mixed = mixing.mixed_documents(frame)
    assert mixed.columns == frame.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: len(r.shards) for r in rows if r.shards})
    assert mixing.mix_plan(frame.limit(0)).count() == 0


def test_shard_quotas_keep_every_block(spark):
    quotas = spark.createDataFrame([("a", 500), ("b", 100), (None, 40)], "source string, blocks long")
    rows = mixing.shard_quotas(quotas, shards=6).collect()
    assert {s: sum(r.blocks for r in rows if r.source == s) for s in ("a", "b", None)} == {"a": 500, "b": 100, None: 40}
    per_shard = Counter()
    for r in rows:
        per_shard[r.shard] += r.blocks
    assert len(per_shard) == 6 and max(per_shard.values()) - min(per_shard.values()) <= 2


def test_quality_on_held_out_documents(spark):
    random = np.random.default_rng(0)
    good = lambda: " ".join("".join(random.choice(list("abcdefgh"), 5)) for _ in range(40)) + "."
    texts = [good() if i % 3 else good().replace(" ", " ### ") for i in range(600)] + [None, "", "ok"]
    frame = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(600, None), (9999, 1)],
                                   "doc_id long, quality int")
    weights = quality.trained_weights(frame, labels)
    rows = quality.quality_scores(frame, weights).withColumn("held_out", quality.held_out()).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    unseen = [r.predicted == (r.doc_id % 3 > 0) for r in rows if r.held_out and r.doc_id < 600]
    assert len(unseen) > 100 and np.mean(unseen) > 0.98
    assert quality.drop_low_quality(frame, labels).columns == frame.columns
    untrained = quality.trained_weights(frame, labels.limit(0))
    assert {r.score for r in quality.quality_scores(frame, untrained).collect()} == {0.5}
