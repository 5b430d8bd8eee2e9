"""Hard negatives, licence wordings and ranked search against plain versions. All rows are made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives as mining
from ledgerline.llm import lexical_search, licenses, queries
from ledgerline.llm.lexical_search import rank_documents
from ledgerline.llm.top_rows import Top

ODD_TEXTS = [None, "", " \n\t", "x", "\0", "é" * 5000, "mit license " * 20_000]


def plain_negatives(rows):
    """Every anchor's negatives by comparing all rows."""
    points = {}
    for key, vector, label in rows:
        if None not in (key, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            own = (label, [math.floor(256 * x) for x in vector])
            points[key] = min(points[key], own) if key in points else own
    found = set()

    def score(a, b):
        return sum(x * y for x, y in zip(points[a][1], points[b][1], strict=False))

    for anchor in (k for k in points if k % 3 == 0):
        ordered = sorted((-score(anchor, k), k) for k in points if k != anchor)
        own = [(-s, k) for s, k in ordered if points[k][0] == points[anchor][0]][:5]
        for best, positive in own:
            window = [(-s, k) for s, k in ordered if points[k][0] != points[anchor][0] and 30 * best <= -100 * s <= 90 * best]
            found |= {(anchor, positive, rank, k, best, s) for rank, (s, k) in enumerate(window[:10], 1)}
    return found


@pytest.mark.parametrize("block_rows", [7, 2048])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.5, (4, 6))
    rows = [(n, [float(x) for x in np.float32(centres[n % 4] + rng.normal(0, 0.1, 6))], int(rng.integers(0, 3))) for n in range(240)]
    rows += [(300 + n, rows[0][1], n % 2) for n in range(60)]
    rows += [(3, [0.5] * 6, 0), (3, [0.5] * 6, 0), (None, [1.0] * 6, 1), (400, None, 1), (401, [1.0] * 6, None), (402, [], 1)]
    rows += [(403, [1.0, None], 1), (404, [float("nan")] * 6, 1), (405, [float("inf")] * 6, 1), (408, [0.25, 0.5], 2), (-9, [-1.0] * 6, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("id", F.lit(1)).withColumn("row", F.lit(1))
    found = mining.hard_negatives(table, F.col("vec_id") % 3 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_negatives(rows)


def test_hard_negatives_of_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 1)], "vec_id long, embedding array<float>, label int")
    for rows in (table, table.limit(1), table.limit(0)):
        assert mining.hard_negatives(rows, F.lit(True)).collect() == []


def test_zone_maps_leave_out_blocks_that_cannot_matter():
    low, high = np.array([[9.0, 0], [0, 9]]), np.array([[10.0, 1], [1, 10]])
    zones = mining.ZoneMaps(np.array([4, 5]), np.array([8, 8]), np.array([1, 1]), np.array([1, 1]), low, high)
    anywhere = np.array([[-np.inf]]), np.array([[np.inf]])
    assert zones.needed(np.array([[1.0, 0]]), np.array([1]), *anywhere, True, 5).tolist() == [4]
    assert zones.needed(np.array([[1.0, 0]]), np.array([2]), *anywhere, True, 5).tolist() == []
    assert zones.needed(np.array([[1.0, 0]]), np.array([2]), np.array([[0.0]]), np.array([[5.0]]), False, 5).tolist() == [5]


def test_the_curve_visits_every_cell_by_single_steps():
    for axes, bits in ((2, 3), (3, 2), (4, 1)):
        cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * axes), -1).reshape(-1, axes)
        place = mining.hilbert_index(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_top_rows_equal_a_sort():
    rng = np.random.default_rng(1)
    scores, ids, top = rng.integers(0, 9, (4, 100)).astype(float), rng.permutation(100), Top(6, 4)
    for at in range(0, 100, 9):
        top.add(scores[:, at : at + 9], ids[at : at + 9])
    for query in range(4):
        assert top.ids[top.query == query].tolist() == ids[np.lexsort([ids, -scores[query]])][:6].tolist()


def template_pattern(template):
    """The template as a regular expression over words that each end in a space."""
    parts = re.findall(r"\[|\]|\{\d+-\d+\}|[^\s\[\]{}]+", template)
    known = {"[": "(?:", "]": ")?"}
    return re.compile("".join(known.get(p) or (f"(?:[^ ]+ ){p.replace('-', ',')}" if p[0] == "{" else re.escape(p) + " ") for p in parts))


@pytest.mark.parametrize("template", ["a b", "a [b] c", "a [b [c]] {0-2} d", "a {1-3} b", "a a [b] a", "a {2-2}"])
def test_wordings_match_like_a_regular_expression(template):
    rng = np.random.default_rng(3)
    automaton, pattern = licenses.WordingAutomaton({"x": [template]}), template_pattern(template)
    texts = [" ".join(rng.choice(list("abcde"), rng.integers(0, 12))) for _ in range(400)]
    for text, found in zip(texts, automaton.scan(pa.array(texts, pa.string())).to_pylist(), strict=True):
        words = [w + " " for w in text.split()]
        starts = [n for n in range(len(words)) if pattern.match("".join(words[n:]))]
        assert found["n_words"] == len(words) and [m["first_word"] for m in found["matches"]] == starts


def test_templates_with_faulty_markup_are_refused():
    for template in ("", "[a] b", "a [b", "a ] b", "{0-3} a", "a {3-1}", "a-b"):
        with pytest.raises(ValueError):
            licenses.WordingAutomaton({"x": [template]})


def test_license_scan_of_documents(spark, tmp_path):
    texts = [*ODD_TEXTS, "Released under the\nMIT License.", "MITLicense mit-license, General public license", "the mit licenses"]
    texts.append("Permission is hereby granted, free of charge, to any person")
    texts.append(licenses.WORDINGS["mit-text"][0].replace("{1-8}", "authors or copyright holders").replace("[including the next paragraph]", ""))
    documents = spark.createDataFrame([(n, t, "l") for n, t in enumerate(texts)], "doc_id long, text string, labels string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.license_scan(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for key, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(n, k) for k, p in licenses.NAMES.items() for n in range(len(words)) if words[n : n + len(p.split())] == p.split()]
        row = found[key]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row["base_labels"] == ",".join(sorted({k for _, k in places}))
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
    assert found[7]["labels"] == "mit,mit-notice" and found[7]["score"] == 1
    assert found[10]["labels"] == "" and found[11]["labels"] == "mit-text" and found[11]["score"] == 1


def plain_ranking(documents, items):
    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    held = [(key, found, found.total()) for key, text in documents if key is not None and (found := terms(text))]
    total, all_terms = len(held), sum(n for *_, n in held)
    documents_with, out = Counter(t for _, found, _ in held for t in found), set()
    for item, text in items:
        ranked = []
        for key, found, n in held:
            m = 75 + 25 * n * total // all_terms
            score = sum(
                times * math.floor(1000 * math.log((2 * total + 2) / (2 * documents_with[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 12 * m))
                for t, times in terms(text).items()
                if t in found
            )
            ranked += [(-score, key)] if score > 0 else []
        out |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(ranked)[:20], 1)}
    return out


@pytest.mark.parametrize("block_chars", [200, 250_000])
def test_ranking_equals_scores_of_all_documents(spark, monkeypatch, block_chars):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block_chars)
    rng = np.random.default_rng(2)
    words = ["The", "the", "of", "é1", *[f"w{n}" for n in range(60)]]
    share = 1 / np.arange(1, len(words) + 1)
    texts = ["-".join(rng.choice(words, rng.integers(0, 60), p=share / share.sum())) for _ in range(150)]
    documents = [*enumerate([*ODD_TEXTS, *texts, texts[0], texts[0]]), (None, "the of"), (-1, "of")]
    items = [*enumerate([*texts[:12], "", None, "the the the of", "absent", "x " * 3000])]
    table = spark.createDataFrame(documents, "doc_id long, text string").withColumn("rank", F.lit("1"))
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = rank_documents(table, asked).collect()
    assert {tuple(r) for r in found} == plain_ranking(documents, items) and len(found) == len(set(found))
    assert rank_documents(table.limit(0), asked).count() == rank_documents(table, asked.limit(0)).count() == 0


def test_sharing_sums_the_same_terms():
    rng = np.random.default_rng(4)
    items = [np.unique(rng.integers(0, 40, rng.integers(0, 30))) for _ in range(50)]
    pairs, sums = lexical_search.shared_sets(items, 40)
    sets = [Counter([n]) for n in range(40)]
    for a, b in pairs:
        sets.append(sets[a] + sets[b])
    assert [sum((sets[n] for n in parts), Counter()) for parts in sums] == [Counter(i.tolist()) for i in items]
    assert len(pairs) + sum(map(len, sums)) < sum(map(len, items))
