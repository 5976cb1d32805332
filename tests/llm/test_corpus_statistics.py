"""Resampling, source audit and language labels against brute force and held-out labels, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from larkspur.llm import divergence, languages, resampling
from larkspur.operators.ranking import numbered

# Made-up rows: `score`, `rank`, `term` and `n` clash with names that the operators use.
DOC = "doc_id long, text string, lang string, source string, score string, rank string, term string, n string"
SYLLABLES = {"en": ["th", "er", "ing", "wh", "and"], "de": ["sch", "ung", "ein", "ä", "ß"], "fr": ["é", "eau", "oi", "ç", "lle"]}


def made_up_words(rng: random.Random, lang: str, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n)]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [
        (" ".join(made_up_words(rng, lang, rng.choice([3, 25, 60]))).title(), lang, rng.choice(["a", "b", None, "Ä"]))
        for lang in ("en", "de", "fr") for _ in range(60)
    ]
    texts += [(None, "en", "a"), ("", None, "only empty"), (" \n?!7 ", "en", "b"), ("x" * 50_000, "de", None), ("ER wh " * 20_000, "en", "b")]
    texts += [texts[0], texts[0]]
    return [(i, *t, "x", "x", "x", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOC)


def test_rows_are_numbered_along_the_order(spark):
    table = spark.createDataFrame([(i % 3, i) for i in range(500)], "`a b` long, i long")
    found = numbered(table, ["`a b`", "i"], "number").orderBy("number").collect()
    assert [tuple(r) for r in found] == [(*r, n + 1) for n, r in enumerate(sorted((i % 3, i) for i in range(500)))]
    assert numbered(table.where("i < 0"), ["i"], "number").collect() == []


def resampled(rows, target):
    """Brute force: all scores, sorted."""
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    texts = {r[0]: words.findall(lowered(r[1])) for r in rows}
    def bucket(word):
        return zlib.crc32(word.encode()) % resampling.BUCKETS

    s = collections.Counter(bucket(w) for t in texts.values() for w in t)
    t = collections.Counter(bucket(w) for x in target for w in words.findall(lowered(x)))
    all_s, all_t = sum(s.values()) + resampling.BUCKETS, sum(t.values()) + resampling.BUCKETS
    out = []
    for i, own in texts.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in map(bucket, own)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    eligible = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(eligible[: len(eligible) // 10]):
        row[4] = place + 1
    return sorted(map(tuple, out))


def test_resampling_equals_sorting_all_scores(spark, rows, docs):
    target = ["Ing and whing " * 9, None, "", "é"]
    scored = resampling.importance_scores(docs, spark.createDataFrame([(t,) for t in target], "text string")).cache()
    assert sorted(map(tuple, resampling.with_ranks(scored).collect())) == resampled(rows, target)


def test_the_bracket_widens_until_it_holds_the_cut(spark, monkeypatch):
    monkeypatch.setattr(resampling, "MARGIN", 0)  # the bracket starts as the one score below the cut
    scored = spark.createDataFrame([(i, 30, i) for i in range(1000)], "doc_id long, n_features long, score long")
    found = {r["doc_id"]: r["rank"] for r in resampling.with_ranks(scored).where("rank is not null").collect()}
    assert found == {i: 1000 - i for i in range(900, 1000)}


def audited(rows):
    """Brute force: every term of every source."""
    find = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+").findall
    documents, by_source, by_lang = (collections.defaultdict(collections.Counter) for _ in range(3))
    for _, text, lang, source, *_ in rows:
        terms, lang, source = find(lowered(text)), lang or "", source or ""
        documents[lang].update(set(terms))
        by_source[lang, source].update(terms)
        by_lang[lang].update(terms)
    out = set()
    for lang, whole in by_lang.items():
        kept = [t for t, n in documents[lang].items() if n >= divergence.LEAST_DOCUMENTS]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        own = {s: shares(c) for (a, s), c in by_source.items() if a == lang}
        q = shares(whole)
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - own[o][t]) for t in kept), o.encode()) for o in own if o != source]
            marks = [(q[t] - p[t], t.encode()) for t in kept if by_source[lang, source][t] and p[t] > q[t]]
            for part, found in (("pair", pairs), ("term", sorted(marks)[:50])):
                out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(sorted(found))}
    return out


def test_source_audit_equals_comparing_every_term(rows, docs):
    found = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == audited(rows)
    assert {r[2] for r in found} == {"pair", "term"}


def test_source_audit_of_an_empty_table(docs):
    assert divergence.source_divergence(docs.where("doc_id < 0")).collect() == []


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([3, 7 * 10**14, 10**15]), np.array(10**15)
    assert divergence.share(counts, total).tolist() == [1 + 10**9 * c // 10**15 for c in counts.tolist()]


def test_the_skyband_holds_every_term_that_few_dominate():
    rng = np.random.default_rng(1)
    group, whole, spelling = rng.integers(1, 20, 3000), rng.integers(1, 90, 3000), rng.permutation(3000)
    beaten = (group >= group[:, None]) & (whole <= whole[:, None]) & (spelling < spelling[:, None])
    assert sorted(divergence.skyband(group, whole, spelling, 5)) == np.flatnonzero(beaten.sum(axis=1) < 5).tolist()


def test_forward_backward_equals_all_labellings():
    rng = np.random.default_rng(2)
    emission, turns = rng.random((7, 2)), rng.random((2, 2))
    first, size = np.array([0, 2, 7]), np.array([2, 5, 0])
    ahead, behind = languages.forward_backward(emission, first, size, turns)
    found = ahead * behind / (ahead * behind).sum(axis=1, keepdims=True)
    for a, n in zip(first, size):
        want = np.zeros((n, 2))
        for labels in np.ndindex(*[2] * n):
            weight = np.prod([emission[a + i, x] for i, x in enumerate(labels)]) * np.prod([turns[x] for x in zip(labels, labels[1:])])
            want[np.arange(n), labels] += weight if n else 0
        assert np.allclose(found[a : a + n], want / want.sum(axis=1, keepdims=True))


def test_languages_of_held_out_and_mixed_texts(spark, rows, docs):
    model = languages.learn_languages(docs)
    rng = random.Random(99)
    texts = [" ".join(made_up_words(rng, lang, 12)) for lang in ("en", "de", "fr") for _ in range(20)]
    mixed = " ".join(made_up_words(rng, "en", 30) + made_up_words(rng, "fr", 20) + made_up_words(rng, "de", 600))
    odd = [None, "", "123 —!", "́", mixed, "é" * 100_000]
    new = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts + odd)], "doc_id long, text string, lang string, score string")
    found = [tuple(r) for r in languages.label_languages(new, model).orderBy("doc_id").collect()]
    assert [r[1] for r in found[:60]] == ["en"] * 20 + ["de"] * 20 + ["fr"] * 20
    assert all(0 <= r[2] <= 1 for r in found)
    assert [r[1] for r in found[60:]] == ["und"] * 4 + ["de", "fr"]
    spans = [(s["lang"], s["words"]) for s in found[64][3]]
    assert [s[0] for s in spans] == ["en", "fr", "de"] and abs(spans[0][1] - 30) <= 2 and sum(s[1] for s in spans) == 650


def test_without_labels_every_language_is_unknown(docs):
    model = languages.learn_languages(docs.where("doc_id < 0"))
    assert {tuple(r) for r in languages.label_languages(docs, model).select("lang_pred", "score").collect()} == {("und", 0.0)}
    assert languages.label_languages(docs.where("doc_id < 0"), model).collect() == []
