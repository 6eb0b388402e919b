"""Source mixing, spelling variants and ranked search against brute force, on made-up and stored rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from granary.llm import mixing, ranked, spelling

COLUMNS = "doc_id long, text string, source string, n_words long, word string, score long"
# Made-up rows: null and empty texts, repeated and missing ids, a null source, columns that clash with results.
ODD = [(1, None, "a"), (2, "", "a"), (3, "  \n ", None), (4, "Überraschung 1x überraschung", "b"), (4, "other words", "b"),
       (None, "no id here", None), (5, "word " * 30_000, "é"), (6, "x" * 50_000, "é")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, s, 7, "w", 8) for i, t, s in ODD], COLUMNS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def _stored(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()]


# Mixing


def _targets(sizes: dict, share=1.5, most=2):
    """Brute force: share the budget, stop at the limit, share the excess again."""
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    target, left = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    while left > 1e-6:
        free = [s for s in sizes if target[s] < most * sizes[s] - 1e-9]
        whole = sum(weight[s] for s in free)
        rise = {s: min(left * weight[s] / whole, most * sizes[s] - target[s]) for s in free}
        for s, more in rise.items():
            target[s] += more
        left -= sum(rise.values())
    return target


def _check_mix(result, rows):
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(re.findall(mixing.WORD, text or ""))
    targets = _targets(sizes)
    expected = sorted(((i is None, i or 0), n := len(re.findall(mixing.WORD, t or "")), sizes[s], round(targets[s], 3)) for i, t, s in rows)
    assert sorted(((r.doc_id is None, r.doc_id or 0), r.size, r.source_size, round(r.target, 3)) for r in result) == expected
    assert all(r.taken == r.copies * r.size and 0 <= r.copies <= 2 for r in result)
    taken = Counter()
    for r in result:
        taken[r.source_size, r.target] += r.taken
    return taken


def test_sources_meet_their_targets(spark, sf_dir):
    result = mixing.document_mix(spark, sf_dir).collect()
    for (_, target), taken in _check_mix(result, _stored(spark, sf_dir)).items():
        assert abs(taken - target) <= 1
    assert {tuple(r) for r in mixing.document_mix(spark, sf_dir).collect()} == {tuple(r) for r in result}


def test_mix_of_odd_rows(odd, none):
    _check_mix(mixing.mix_sources(odd).collect(), ODD)
    assert mixing.mix_sources(none).count() == 0


def test_budget_is_met_as_well_as_any_choice_could():
    rng = random.Random(5)
    for _ in range(200):
        lengths = Counter(rng.choice([1, 3, 10, 11, 40, 41, 500]) for _ in range(rng.randint(1, 12)))
        sizes, counts = map(np.array, zip(*sorted(lengths.items())))
        budget = rng.randint(0, int(sizes @ counts))
        sums = {0}
        for size in lengths.elements():
            sums |= {s + size for s in sums}
        taken = mixing.fit_budget(sizes, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        if budget <= 2 * sizes[-1]:
            assert abs(int(sizes @ taken) - budget) == min(abs(s - budget) for s in sums)


# Spelling variants


def _words(rows, least=7):
    n = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            mark = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if mark % 31 == 0:
                run = run[:mark % len(run)] + run[mark % len(run) + 1:]
            n[run] += len(run) >= least
    return {w: c for w, c in n.items() if c >= 2}


def _variants(n):
    """Brute force by deleting letters: words one edit apart share a word with a letter less, or are one."""
    holes = defaultdict(set)
    for word in n:
        for i in range(len(word)):
            holes[word[:i] + "\0" + word[i + 1:]].add(word)
    near = defaultdict(set)
    for group in holes.values():
        for a in group:
            near[a] |= group - {a}
    for word in n:
        for i in range(len(word)):
            if (less := word[:i] + word[i + 1:]) in n:
                near[word].add(less)
                near[less].add(word)
    form = {}
    for word in n:
        best = min(near[word], key=lambda w: (-n[w], w), default=None)
        form[word] = best if best and n[best] >= 10 * n[word] else None
    out = set()
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    return out


def test_variants_equal_brute_force(spark, sf_dir):
    n = _words(_stored(spark, sf_dir))
    assert len(n) > 5000
    assert {tuple(r) for r in spelling.document_spellings(spark, sf_dir).collect()} == _variants(n)


def test_small_cells_lose_no_pair(spark, monkeypatch):
    rng = random.Random(3)
    made = {"".join(rng.choices("abcdé", k=rng.randint(7, 10))): rng.choice([2, 3, 50, 900]) for _ in range(6000)}
    words = spark.createDataFrame(list(made.items()), "word string, n long")
    near = {r.word: (r.n_near, r.best and r.best.word) for r in spelling.near_words(words, cell_words=100).collect()}
    for word, _, _, _, n_near, _ in _variants(made):
        assert near[word][0] == n_near


def test_variants_of_odd_rows(odd, none):
    words = spelling.count_words(odd).filter("n >= 2")
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == _variants(_words(ODD))
    assert spelling.spelling_variants(spelling.count_words(none)).count() == 0


# Ranked search


def _ranking(rows, items, k=20):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    terms = lambda t: ["".join(c.lower() if c.isascii() else c for c in w) for w in term.findall(t or "")]
    found = [(i, Counter(terms(t))) for i, t, *_ in rows]
    n_documents, n_terms = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    holding = Counter(t for _, c in found for t in c)
    asked = defaultdict(list)
    for item_id, text in items:
        asked[item_id] += terms(text)
    out = set()
    for item_id, words in asked.items():
        scores = []
        for doc_id, c in found:
            m = 75 + 25 * c.total() * n_documents // n_terms if n_terms else 0
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[w] + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in words if c[w])
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_ranking_equals_brute_force(spark, sf_dir):
    items = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/benchmark.parquet").collect()]
    result = ranked.benchmark_matches(spark, sf_dir)
    assert {tuple(r) for r in result.collect()} == _ranking(_stored(spark, sf_dir), items)


def test_ties_shards_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked, "BLOCK_BYTES", 10)
    monkeypatch.setattr(ranked, "FIRST_DEPTH", 2)
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(["alpha", "beta", "gamma", "delta", "x1"], k=rng.choice([1, 2, 2, 9])))) for i in range(400)]
    items = [(1, "alpha beta"), (2, "gamma gamma X1 nowhere"), (3, None), (4, "delta"), (4, "beta")]
    result = ranked.rank_documents(spark.createDataFrame(rows, "doc_id long, text string"),
                                   spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert sorted(map(tuple, result.collect())) == sorted(_ranking(rows, items, 7))


def test_ranking_of_odd_rows(spark, odd, none):
    items = [(1, "Überraschung word no"), (2, "other")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in ranked.rank_documents(odd, asked).collect()} == _ranking(ODD, items)
    assert ranked.rank_documents(none, asked).count() == 0
    assert ranked.rank_documents(odd, asked.limit(0)).count() == 0
