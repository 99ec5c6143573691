"""Language model, neighbours, personal data, archive and conversations on small made-up tables."""

import base64
import hashlib
import math
import time
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.llm import chat, language_model, neighbours, personal_data, warc


def test_language_model_equals_direct_counts(spark):
    random = np.random.default_rng(1)
    texts = [" ".join(random.choice(["a", "B", "b", "cat", "é", "dog,", "x"], random.integers(0, 30))) for _ in range(200)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, "new words"])], "doc_id long, text string")
    trained = frame.where("doc_id < 150")
    rows = language_model.text_scores(frame, language_model.train_model(trained, bits=3)).collect()
    words = {r.doc_id: [*(r.text or "").encode().lower().split(), 1] for r in frame.collect()}
    counts = Counter(w for i in range(150) for w in words[i])
    pairs = Counter(p for i in range(150) for p in zip([0, *words[i]], words[i]))
    triples = Counter(t for i in range(150) for t in zip([0, *words[i]], words[i], words[i][1:]))
    ways = Counter((b, c) for _, b, c in triples) | Counter({p: n for p, n in pairs.items() if p[0] == 0})
    assert set(ways) == set(pairs)
    before = Counter(b for _, b in pairs)

    def discounts(values):
        n = [sum(v == k for v in values) for k in (1, 2, 3, 4)]
        if not all(n):
            return [0, 0.5, 0.5, 0.5]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *np.clip([1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]],
                            0.01, [0.99, 1.99, 2.99])]

    def mixed(table, context, word, lower):
        """The discounted share of ``word`` after ``context``, with what the discounts free passed on to ``lower``."""
        d = discounts(table.values())
        after = {k[-1]: n for k, n in table.items() if k[:-1] == context}
        if not after:
            return lower
        own = after.get(word, 0)
        return (own - d[min(own, 3)] + sum(d[min(n, 3)] for n in after.values()) * lower) / sum(after.values())

    @cache
    def chance(a, b, c):
        e = discounts(before.values())
        alone = (before[c] - e[min(before[c], 3)] + sum(e[min(n, 3)] for n in before.values()) / (len(counts) + 1)) / len(pairs)
        return mixed(triples, (a, b), c, mixed(ways, (b,), c, alone))

    for a, b in ((None, 0), (0, b"a"), (b"a", b"b"), (b"b", b"new"), (b"new", b"a")):
        assert sum(chance(a, b, c) for c in counts) + chance(a, b, b"unseen") == pytest.approx(1)
    assert len(rows) == 202
    for r in rows:
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), sum(counts.values()))
        assert r.score == pytest.approx(sum(
            math.log10(chance(*t)) for t in zip([None, 0, *own], [0, *own], own)))


def test_language_model_spreads_frequent_pairs(spark):
    texts = spark.createDataFrame([(i, f"a b w{i % 40} a b c") for i in range(300)], "doc_id long, text string")
    together, spread = ([r.score for r in language_model.text_scores(texts, language_model.train_model(
        texts, 3, limit)).orderBy("doc_id").collect()] for limit in (1000, 5))
    assert spread == pytest.approx(together)


def test_neighbours(spark):
    random = np.random.default_rng(2)
    points = random.normal(size=(3000, 16)).astype(np.float32)
    points[500:1400] = points[7]  # one vector with many copies
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9000, None), (9050, [0.0] * 16), (9100, [float("nan")] * 16), (9150, [1.0, None] * 8), (9200, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, vector array<float>").where(
        neighbours.is_searchable(F.col("vector")))
    found = neighbours.nearest(neighbours.build_index(frame, shard_rows=700), frame.where("vec_id % 50 = 0"), query_rows=20)
    got = defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    exact = points.astype(float)
    lengths = np.sqrt((exact ** 2).sum(axis=1))
    hits = 0
    for q in range(0, 3000, 50):
        scores = exact @ exact[q] / lengths / lengths[q]
        best = [i for i in np.lexsort((np.arange(3000), -scores.round(12))) if i != q][:5]
        hits += len(set(best) & {i for i, _ in got[q]})
        assert [i for i, _ in got[q]] == sorted((i for i, _ in got[q]), key=lambda i: (-scores[i].round(12), i))
        assert [s for _, s in got[q]] == pytest.approx([scores[i] for i, _ in got[q]])
    assert hits >= 0.95 * 300 and set(got) == set(range(0, 3000, 50))
    assert neighbours.nearest(neighbours.build_index(frame.limit(0)), frame.limit(0)).count() == 0


def test_personal_data(spark):
    # Addresses and numbers made up for the test.
    texts = ["mail a.b@mail.example.com now", "ip 10.0.0.1 or 999.1.1.1", "card 4111 1111 1111 1111, not 4111111111111112",
             "call +1 (456) 555-2186 today", "none at all", None, "", "é ü a@b.co x@y@z.org", "1" * 50_000, "@" * 50_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    field = personal_data.fit_field(*personal_data.labelled_chains([t for t in texts[:5]]))
    rows = {r.doc_id: r for r in personal_data.personal_data(frame, field).collect()}
    found = {i: [texts[i][int(a):int(b)] for _, a, b in (s.split(":") for s in r.spans.split(",") if s)]
             for i, r in rows.items()}
    assert [found[i] for i in range(8)] == [["a.b@mail.example.com"], ["10.0.0.1"], ["4111 1111 1111 1111"],
                                           ["+1 (456) 555-2186"], [], [], [], ["a@b.co", "y@z.org"]]
    assert rows[5].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_counts_do_not_depend_on_the_random_field(spark):
    # A number made up for the test: from its usual form, the field learns forms that no pattern covers.
    training = [f"order {i} paid with 4111 1111 1111 1111 today" for i in range(100)]
    field = personal_data.fit_field(*personal_data.labelled_chains(training))
    texts = ["order 7 paid with 4111.1111.1111.1111 today", "order 7 paid with 4111 1111 1111 1111 today"]
    rows = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), field)
    dotted, spaced = sorted(rows.collect())
    assert dotted.spans == spaced.spans == "card:18:37" and (dotted.n_card, spaced.n_card) == (0, 1)
    assert dotted.base_sha256 == hashlib.sha256(b"").hexdigest()


def test_address_parts_may_have_many_zeros():
    # An address made up for the test.
    text = "0" * 5000 + ".0.0." + "0" * 5000 + "7"
    assert personal_data.pattern_spans(text)[0] == (0, 1, len(text))
    assert not personal_data.is_valid(1, "0256.1.1.1")


def test_vectors_of_one_direction_tie(spark):
    rows = [(i, [float(k * (1 + i % 37)) for k in (1, 2, 3)]) for i in range(400)] + [(999, [3.0, -1.0, 0.5])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    found = neighbours.nearest(neighbours.build_index(frame), frame.where("vec_id IN (100, 0)")).orderBy("query_id", "rank")
    assert [r.vec_id for r in found.collect()] == [1, 2, 3, 4, 5, 0, 1, 2, 3, 4]


def test_long_words_take_no_longer_than_short_ones():
    texts = ["x" * 1_000_000, "a1 " + "y" * 1_000_000 + " b2"]
    began = time.perf_counter()
    assert [len(c) for t in texts for c in personal_data.marked_chains(t)] == [3]
    assert time.perf_counter() - began < 5


def test_random_field_finds_what_patterns_miss():
    """Trained on some made-up numbers, it finds others in forms that no pattern covers, and leaves other numbers alone."""
    random = np.random.default_rng(4)

    def card():
        digits = "4" + "".join(map(str, random.integers(0, 10, 14)))
        return next(digits + str(d) for d in range(10) if personal_data.passes_luhn(digits + str(d)))

    phone = lambda: f"+{random.integers(1, 9)} {random.integers(200, 999)} {random.integers(200, 999)} {random.integers(1000, 9999)}"
    plain = lambda: f"on {random.integers(1, 29)}/{random.integers(1, 13)}/2024 we sold {random.integers(1, 9999)} units at 12.50 each"
    training = [f"paid with {card()} today" if i % 3 == 0 else f"call {phone()} now" if i % 3 == 1 else plain() for i in range(300)]
    field = personal_data.fit_field(*personal_data.labelled_chains(training))
    held_out = [personal_data.rewritten(t, personal_data.pattern_spans(t), i) for i, t in enumerate(
        [f"paid with {card()} today" if i % 2 else f"call {phone()} now" for i in range(200)])]
    missed = [(text, spans) for text, spans in held_out if not personal_data.pattern_spans(text)]
    found = [every for _, every in personal_data.find_spans([text for text, _ in missed], field)]
    assert len(missed) > 100 and np.mean([f == spans for f, (_, spans) in zip(found, missed)]) > 0.9
    assert not any(every for _, every in personal_data.find_spans([plain() for _ in range(200)], field))
    blank = personal_data.fit_field([], [])
    assert not any(every for _, every in personal_data.find_spans([text for text, _ in missed], blank))


def test_long_addresses_have_the_shape_of_short_ones():
    # Addresses made up for the test.
    assert personal_data.word_shape("x" * 60 + "@exämple.com") == personal_data.word_shape("x@exämple.com") == "a@a.a"


def test_viterbi_finds_the_best_path():
    random = np.random.default_rng(3)
    size = len(personal_data.KINDS) + 1
    field = personal_data.ShapeField(random.normal(size=(personal_data.FEATURES + 1, size)), random.normal(size=(size, size)))
    field.features[personal_data.FEATURES] = 0
    chains = [random.integers(0, personal_data.FEATURES, (n, 4)).tolist() for n in (1, 2, 4, 5)]
    for chain, labels in zip(chains, personal_data.best_labels(chains, field)):
        score = lambda path: sum(field.features[f, k] for fs, k in zip(chain, path) for f in fs) + sum(
            field.moves[a, b] for a, b in zip(path, path[1:]))
        every = np.stack(np.meshgrid(*[range(size)] * len(chain), indexing="ij"), -1).reshape(-1, len(chain))
        assert score(labels) == pytest.approx(max(map(score, every)))


def test_archive_restores_records(spark, tmp_path):
    pages = [(0, "http://a/", "x"), (1, None, "x"), (2, "u", None), (3, "u", ""), (4, "u", "é" * 1000), (5, "u", "x")]
    records = warc.page_records(spark.createDataFrame(pages, "page_id long, url string, html string"), min_payload=1)
    warc.write_archive(records, f"{tmp_path}/archive")
    original = sorted(r.header.encode() + b"\r\n\r\n" + bytes(r.payload) + b"\r\n\r\n" for r in records.collect())
    assert sorted(bytes(r.record) for r in warc.read_archive(spark, f"{tmp_path}/archive").collect()) == original
    assert warc.read_payloads(spark, f"{tmp_path}/archive").count() == 3
    listed = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, f"{tmp_path}/archive").collect()}
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    assert listed[5] == (1, digest("x"), "revisit", 0) and listed[3] == (0, digest(""), "response", None)
    assert listed[4] == (2000, digest("é" * 1000), "response", None)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<|says|>"]), st.lists(st.sampled_from(
    [*chat.CONTROL_STRINGS, "\\", "<", "<\\s>", "|turn|>", "a\n", "é"])).map("".join))))
def test_turns_read_back(turns):
    text, learnt = chat.format_turns(turns)
    assert chat.parse_turns(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in learnt] == [t for role, t in turns if role == "assistant"]
    for mark in (chat.TURN, chat.SAYS, chat.END):
        assert text.count(mark) == len(turns)


def test_best_branches_of_trees(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "good", 3.0), (1, 3, 1, "assistant", "bad", 1.0),
            (1, 4, 3, "user", "more", None), (2, 9, 77, None, None, None)]
    rows += [(3, i, i - 1 if i else None, "user", str(i), 1.0) for i in range(70)]
    frame = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    best = {(r.tree, r.branch): [t for _, t in chat.parse_turns(r.formatted)] for r in chat.format_trees(frame, 2).collect()}
    assert best == {(1, 1): ["q", "good"], (1, 2): ["q", "bad", "more"], (2, 1): [""], (3, 1): [str(i) for i in range(70)]}
    assert chat.format_trees(frame.limit(0)).count() == 0
    with pytest.raises(ValueError):
        chat.reply_paths(spark.createDataFrame([(1, 1, 2), (1, 2, 1)], "tree long, node long, parent long"))
