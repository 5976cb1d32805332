"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larkspur.llm import (
    decontamination,
    mixing,
    near_duplicates,
    repeated_passages,
    sharding,
    token_files,
    top_k,
    toxicity,
    url_rules,
    web_archives,
)
from larkspur.llm.components import connected_components
from larkspur.llm.words import ALPHANUMERIC, SPACED, hashed_words
from larkspur.session import fresh_work_dir
from larkspur.sources.store import stored

DOC = "doc_id long, text string, source string, toxicity string, shard string"


def made_up(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=4)) for _ in range(n))


def documents(spark, texts):
    """Rows with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, None if i % 3 else "s", "x", "y") for i, t in enumerate(texts)], DOC)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    base = made_up(rng, 60)
    near = [" ".join("new" if i == at else w for i, w in enumerate(base.split())) for at in (3, 30, 59)]
    return [None, "", " \n ", "One two", "one  TWO", base, *near, base, made_up(rng, 60), made_up(rng, 30_000), "x" * 100_000]


def test_words_are_cut_as_the_pattern_says():
    texts = ["Ab, cÉ\x1c d\n", None, "", "é\x0bA", "b"]
    for inside, pattern in ((SPACED, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        (chunk,) = hashed_words(pa.array(["skipped", *texts])[1:], inside)
        words = [re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
        assert np.diff(chunk.first).tolist() == [len(w) for w in words]
        seen = dict(zip(itertools.chain(*words), chunk.hashes.tolist()))
        assert [seen[w] for w in itertools.chain(*words)] == chunk.hashes.tolist()
        assert len(set(seen.values())) == len(seen)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = {}
    for node, label in found:
        groups.setdefault(label, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [list(range(21)), list(range(100, 150))]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark, texts):
    sets = [shingles(t) for t in texts]
    want = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                want[i] = want[j] = min(want[i], want[j])
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == want
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    kept = near_duplicates.without_near_duplicates(documents(spark, texts))
    assert kept.columns == documents(spark, []).columns and {r["doc_id"] for r in kept.collect()} == set(want)


def test_documents_that_share_an_id_are_compared_each_on_its_own(spark, texts):
    base, near, other = texts[5], texts[6], texts[10]
    rows = [(1, other), (1, base), (2, near), (3, other), (None, near), (None, None)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found.collect()) == [
        (0, 0), (0, 1), (1, 1), (1, 1), (2, 1), (3, 1),
    ]


def test_every_shared_window_is_found(spark):
    rng = random.Random(3)
    letters = lambda n: [rng.choice("ab") for _ in range(n)]  # two words make shared windows common
    items = [(str(i), " ".join(letters(n))) for i, n in enumerate((14, 12, 10, 3))] + [("n", None), ("e", "?!")]
    docs = [letters(n) for n in (40, 200, 9, 2, 0)]
    found = decontamination.benchmark_hits(
        documents(spark, [" ".join(d) for d in docs] + [None]), spark.createDataFrame(items, "item_id string, text string")
    ).orderBy("doc_id").collect()
    for words, row in zip([*docs, []], found):
        hit, names = set(), set()
        for name, text in items:
            own = re.findall("[ab]+", text or "")
            n = min(10, len(own))
            for i, j in itertools.product(range(len(own) - n + 1), range(len(words) - n + 1)):
                if n and own[i : i + n] == words[j : j + n]:
                    hit |= set(range(j, j + n))
                    names.add(name)
        assert {i for a, b in row["hit_spans"] for i in range(a, b)} == hit
        assert row["hit_items"] == sorted(names) and row["hit_words"] == len(words)


def test_shards_are_gapless_and_only_the_new_one_takes_rows(spark, texts):
    rows = documents(spark, range(3000)).withColumn("grown", sharding.shard_of(F.col("doc_id"), sharding.NINE_SHARDS))
    placed = sharding.place_on_shards(rows.union(rows.limit(5)), sharding.EIGHT_SHARDS, "doc_id").collect()
    for shard in range(8):
        own = [r for r in placed if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own))) and 280 < len(own) < 480
    assert {r["grown"] for r in placed if r["grown"] != r["shard"]} == {8}
    assert sharding.place_on_shards(rows.limit(0), sharding.EIGHT_SHARDS, "doc_id").count() == 0


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "a b " * (i % 7), (None, "b", "a", "a", "a", "a")[i % 6]) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_schedule(docs).collect()
    by_target = {}
    for r in found:
        by_target[r["target"], r["source_size"]] = by_target.get((r["target"], r["source_size"]), 0) + r["size"] * r["copies"]
    total = sum(r["size"] for r in found)
    assert sum(t for t, _ in by_target) == pytest.approx(1.5 * total)
    assert all(abs(taken - t) <= 12 and t <= 2 * size for (t, size), taken in by_target.items())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in found)
    assert mixing.mix_schedule(docs.limit(0)).count() == 0


def test_token_files_hold_what_the_tokenizer_gives(spark, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(token_files.default_vocabulary())
    texts = [*texts[:-2], "a  b\n\n c 's,x. <|endoftext|> ", " "]
    texts = [*texts, "a <|endoftext|> b", "a  b c \u00a0 d, e", "line\nline \x01 z"]
    path = fresh_work_dir(spark, "tokens")
    token_files.write_token_files(documents(spark, texts), path)
    start = 0
    for row, text in zip(token_files.read_token_files(spark, path).orderBy("doc_id").collect(), texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row["ids"], row["start"], row["n_tokens"]) == (ids, start, len(ids))
        start += len(ids)


def test_a_full_encoder_remembers_the_pieces_in_use(monkeypatch):
    monkeypatch.setattr(token_files.PieceEncoder, "MOST", 3)
    encoder, learnt = token_files.PieceEncoder(token_files.default_vocabulary()), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda pieces: (learnt.append(pieces.to_pylist()), learn(pieces)))
    first = encoder.encode(pa.array(["one two three four five"]))[0].tolist()
    again = encoder.encode(pa.array(["one two three six"]))[0].tolist()
    assert learnt[1] == [" six"] and len(encoder._known) == 4
    assert again[:3] == first[:3] and len(again) == 4


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [[int(x) for x in rng.integers(-3, 3, 4)] for _ in range(300)] + [[1, 1, 1, 1]] * 200 + [None, [5], []]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>").repartition(7)
    found = top_k.nearest_vectors(table, table.where("vec_id % 50 = 0 or vec_id = 501"), 5).collect()
    want = set()
    for q in range(0, 500, 50):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors[:500]) if i != q)[:5]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in found} == want
    odd = spark.createDataFrame([([0.5, -0.001],), ([float("nan")],), ([None],), (None,)], "v array<float>")
    assert [r[0] for r in odd.select(top_k.quantized(F.col("v"))).collect()] == [[128, -1], None, None, None]


def test_longest_url_rule_wins(spark):
    urls = ["http://A.example.org/en/12?x", "x://org", "x://org/", "x://notexample.org/es/", "x://example.org/es/1", "no", None, "x://com/fr/#"]
    rules = spark.createDataFrame(url_rules.DEFAULT_RULES, "host string, path string, verdict string")
    table = spark.createDataFrame([(u, "clash") for u in urls], "url string, rule string")
    found = {r["url"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(table, rules).collect()}
    assert [found[u] for u in urls] == [
        ("example.org/en/1", "block"), (None, "allow"), ("org/", "allow"), ("org/", "allow"), ("example.org/es/", "block"),
        (None, "allow"), (None, "allow"), ("com/fr/", "allow"),
    ]


def test_toxicity_learns_from_examples(spark):
    rng = random.Random(5)  # "grk" and "zog" are made-up insults
    rows = [(i, made_up(rng, 30) + (" Grk! zog" if i % 4 == 0 else "")) for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()
    assert all((r["toxicity"] >= 0.5) == (r["doc_id"] % 4 == 0 and r["doc_id"] < 400) for r in scored)
    none = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels.limit(0))).collect()
    assert len(none) == len(rows) and all(0 <= r["toxicity"] < 0.5 for r in none)
    assert toxicity.score_toxicity(docs.limit(0), toxicity.learn_toxicity(docs.limit(0), labels)).collect() == []


def test_toxicity_evidence_equals_all_cosines(spark):
    rng = random.Random(6)  # "grk" is a made-up insult; common words make dense columns, others postings
    common = [made_up(rng, 1) for _ in range(30)]
    rows = [
        (i, " ".join(rng.choices(common, k=rng.randint(5, 40))) + " " + made_up(rng, 4).replace("é", "e")[: rng.randint(0, 9)] + " grk" * (i % 7 == 0))
        for i in range(2600)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 2500").select("doc_id", (F.col("doc_id") % 7 == 0).cast("int").alias("toxic"))
    counts = [collections.Counter(text.lower().split()) for _, text in rows]
    seen = collections.Counter(w for c in counts for w in c)
    examples = collections.Counter(w for c in counts[:2500] for w in c)
    bad = collections.Counter(w for i, c in enumerate(counts[:2500]) if i % 7 == 0 for w in c)
    n_bad = sum(i % 7 == 0 for i in range(2500))

    def weight(word):
        table = np.array([[bad[word], examples[word] - bad[word]], [n_bad - bad[word], 2500 - n_bad - examples[word] + bad[word]]])
        expected = table.sum(axis=1, keepdims=True) * table.sum(axis=0) / 2500
        ratio = 2 * (table[table > 0] * np.log(table[table > 0] / expected[table > 0])).sum()
        strength = (ratio / toxicity.ASSOCIATION) ** 4 if table[0, 0] > expected[0, 0] else 0
        return (math.log(2601 / (1 + seen[word])) + 1) * (toxicity.ORDINARY + strength / (1 + strength))

    place = {w: i for i, w in enumerate(examples)}
    vectors = np.zeros((2600, len(place)))
    for row, own in zip(vectors, counts):
        for w in own.keys() & place.keys():
            row[place[w]] = (1 + math.log(own[w])) * weight(w)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors[2500:] @ vectors[:2500].T
    found = toxicity.score_toxicity(docs.where("doc_id >= 2500"), toxicity.learn_toxicity(docs, labels)).orderBy("doc_id").collect()
    for row, own in zip(found, cosines):
        assert np.allclose(own[row["toxicity_evidence"]], np.sort(own)[::-1][:15], atol=1e-6)


def test_repeated_passages_leave_the_first(spark):
    rng = random.Random(9)
    passage = made_up(rng, 30).capitalize() + ". " + made_up(rng, 25) + "."
    texts = [f"{made_up(rng, 9)}\n{passage}\nend", f"Lead {made_up(rng, 9)}. {passage} Rest", made_up(rng, 80), None, "", passage]
    docs = documents(spark, texts)
    spans = repeated_passages.repeated_spans(docs)
    found = {r["doc_id"]: (texts[r["doc_id"]][r["start"] : r["stop"]].strip(), r["kept_in"]) for r in spans.collect()}
    assert found == {1: (passage, [0]), 5: (passage, [0])}
    cut = {r["doc_id"]: r["text"] for r in repeated_passages.without_repeats(docs, spans).collect()}
    assert cut[0] == texts[0] and cut[5] == "" and cut[3] is None and cut[1] == texts[1].replace(passage + " ", "")


def test_later_copies_of_short_lines_go(spark):
    texts = ["Read on. Or not.\nSee you.", "A b c. See you. D e f.\n read  ON. Or not. \n\nsee you.\nnew", "See you.\nx\nSee you. Or not.\nx"]
    spans = repeated_passages.repeated_spans(documents(spark, texts))
    found = sorted((r["doc_id"], texts[r["doc_id"]][r["start"] : r["stop"]], r["n_words"], r["kept_in"]) for r in spans.collect())
    assert found == [(1, " read  ON. Or not. \n\nsee you.\n", 6, [0]), (2, "See you.\n", 2, [0]), (2, "x", 1, [2])]


def test_repeats_without_spaces_are_long_by_characters(spark):
    rng = random.Random(3)

    def sentence(n: int) -> str:  # made-up characters without meaning
        return "".join(rng.choices("山水火木金土日月天地人心手足", k=n)) + "。"

    passage, short = sentence(90) + sentence(60), sentence(20)
    texts = [sentence(30) + passage + short, f"{sentence(30)}{passage}{sentence(9)}{short}{sentence(9)}"]
    (span,) = repeated_passages.repeated_spans(documents(spark, texts)).collect()
    assert (span["doc_id"], texts[1][span["start"] : span["stop"]], span["kept_in"]) == (1, passage, [0])


def test_archives_keep_payloads_and_refer_to_the_last_copy(spark):
    about = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
    payloads = {1: b"a" * 1500, 2: b"a" * 1500, 3: b"tiny", 4: b"tiny", 5: b"", 6: b"\r\n\r\nWARC/1.0\r\n" * 100}
    content = b"filedesc://t 0.0.0.0 20200101000000 text/plain %d\n%b\n" % (len(about), about)
    for number, payload in payloads.items():
        block = b"HTTP/1.1 200 OK\r\nX-Capture-Id: %d\r\n\r\n" % number + payload
        content += b"http://t/%d 192.0.2.1 20200102030405 text/html %d\n%b\n" % (number, len(block), block)
    work = fresh_work_dir(spark, "archive-test").removeprefix("file:")
    os.makedirs(f"{work}/arc")
    with open(f"{work}/arc/t.arc", "wb") as out:
        out.write(content)
    web_archives.convert_arc(spark, f"{work}/arc", f"{work}/warc")
    found = {r["capture"]: r for r in web_archives.read_captures(spark, f"{work}/warc").collect()}
    for number, payload in payloads.items():
        row = found[number]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 2) if number == 1 else ("response", None))
        assert row["date"] == "2020-01-02T03:04:05Z"
    with pytest.raises(ValueError, match="declared length"):
        list(web_archives.arc_records(content[:-20]))


def test_token_files_keep_the_order_of_the_mix(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, made_up(rng, 20), "de", "abc"[i % 3], 1) for i in range(90)], "doc_id long, text string, lang string, source string, n_chars long")
    mixed = mixing.mixed_documents(docs)
    files = corpus_pipeline.write_tokens(spark, stored(mixed, "mixed"), "").orderBy("start").collect()
    assert [r["doc_id"] for r in files] == [r["doc_id"] for r in mixed.collect()]
