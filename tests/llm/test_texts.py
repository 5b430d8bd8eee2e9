"""Classifiers, page text, decontamination, duplicates, fingerprints and threads against plain versions.

All texts are made up for the tests.
"""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import contamination, merkle, near_duplicates, page_text, quality, queries, quotes, toxicity
from ledgerline.llm.components import connected_components
from ledgerline.llm.key_filter import split_by_keys
from ledgerline.sources.tables import read_table
from tests.conftest import data_dir

ODD_TEXTS = [None, "", " \n\t", "x", "\0", "é" * 5000, "a b " * 20_000]


def words(rng, count, letters="abcdefgh"):
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(count)]


def plain_components(rows, size, percent):
    sets, parent = {}, {}
    for key, text in rows:
        found = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()
        sets[key], parent[key] = grams, key

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {key: (len(sets[key]), root(key)) for key in sets}


@pytest.mark.parametrize(("size", "percent", "nodes", "shingles"), [(3, 85, 4096, 2_000_000), (5, 80, 3, 150)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, size, percent, nodes, shingles):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", nodes)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", shingles)
    rng = random.Random(size)
    texts = [*ODD_TEXTS[:6], "One two", "one TWO", "a b c", "a b c"]
    for _ in range(12):
        base = words(rng, rng.randint(20, 90))
        for edits in range(8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.random())
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit(1))
    found = near_duplicates.near_duplicates(documents, words=size, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain_components(rows, size, percent)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_near_duplicates_leave_one_row_of_each(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "A b  c"), (None, "a b c"), (3, None), (4, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("keys", F.lit("other"))
    left = near_duplicates.without_near_duplicates(documents)
    assert left.columns == documents.columns
    assert sorted((r["doc_id"] or 0) for r in left.collect()) == [0, 1, 3, 4]
    assert near_duplicates.without_near_duplicates(documents.limit(0)).count() == 0


def test_rows_that_repeat_a_key_keep_their_own_links(spark):
    rng = random.Random(5)
    first, second = (" ".join(words(rng, 60)) for _ in range(2))
    rows = [(5, first), (5, second), (4, first + " end"), (7, second + " end")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(4, 4), (5, 4), (5, 5), (7, 5)]


def test_rows_that_repeat_a_key_are_removed_by_their_own_text(spark):
    rng = random.Random(6)
    first, second, third, fourth = (" ".join(words(rng, 60)) for _ in range(4))
    rows = [(5, first), (5, second), (4, first + " end"), (7, second + " end"), (8, third), (8, fourth), (8, fourth), (9, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted(tuple(r) for r in near_duplicates.without_near_duplicates(documents).collect() if r["text"])
    assert left == sorted([(4, first + " end"), (5, second), (8, third), (8, fourth)])


def test_key_filter_loses_no_row_and_no_partner(spark):
    rows = spark.range(-2000, 2000).select(F.col("id").alias("key"), F.lit("x").alias("bits"))
    rows = rows.unionByName(spark.createDataFrame([(None, "y")], "key long, bits string"))
    keys = spark.range(-2000, 2000, 7).select(F.col("id").alias("key"))
    maybe, apart = (part.collect() for part in split_by_keys(rows, "key", keys))
    assert len(maybe) + len(apart) == 4001 and {r["key"] for r in maybe} >= set(range(-2000, 2000, 7))
    assert len(maybe) < 600 and None in {r["key"] for r in apart}


def test_components_of_a_long_chain(spark):
    edges = [(n, n + 1) for n in range(1, 60)] + [(100, 101), (101, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**dict.fromkeys(range(1, 61), 1), 100: 100, 101: 100}


@pytest.mark.parametrize(("share", "block_words"), [(10, 200_000), (5, 400)])
def test_benchmark_items_are_found_with_edits_and_clean_texts_left_alone(spark, monkeypatch, share, block_words):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block_words)
    rng = random.Random(2)
    items = [" ".join(words(rng, rng.randint(15, 60))) for _ in range(40)]
    documents, expected = list(ODD_TEXTS), set()
    for number, item in enumerate(items):
        copy = item.upper().split()
        for _ in range(len(copy) // share):
            at = rng.randrange(len(copy))
            copy[at : at + 1] = rng.choice([[], ["new"], [copy[at], "more"]])
        around = words(rng, 100)
        expected.add((len(documents), number))
        documents += [" ".join([*around[:50], *copy, *around[50:]]), " ".join(words(rng, 150))]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, " ")], "item_id long, text string")
    rows = spark.createDataFrame(list(enumerate(documents)), "doc_id long, text string")
    found = contamination.contaminations(rows, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected
    clean = contamination.without_contaminated(rows, benchmark)
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(documents))) - {doc for doc, _ in expected}
    nothing = benchmark.limit(0)
    assert contamination.contaminations(rows, nothing).count() == 0
    assert contamination.without_contaminated(rows, nothing).count() == len(documents)


def test_an_item_without_its_first_words_is_found_where_a_text_begins():
    rng = random.Random(8)
    items = [words(rng, 20) for _ in range(20)]
    index = contamination.ItemIndex([(n, " ".join(item)) for n, item in enumerate(items)])
    for missing in (1, 3):
        texts = [" ".join(part) for item in items for part in (words(rng, 30), item[missing:])]
        found = [[(m["item_id"], m["edits"], m["first_word"]) for m in row] for row in index.matches(pa.array(texts))]
        assert found == [row for n in range(20) for row in ([], [(n, missing, 0)])]


def test_edit_distance_takes_the_closest_run():
    item = np.array([1, 2, 3, 4], np.uint64)
    assert contamination.edit_distance(item, np.array([9, 1, 2, 4, 9], np.uint64)) == (1, 1, 4)
    assert contamination.edit_distance(item, np.array([1, 2, 3, 4], np.uint64)) == (0, 0, 4)


def test_quality_is_learned_from_good_and_unlabelled_texts():
    rng = random.Random(3)
    good = [" ".join(words(rng, 60)).capitalize() + "." for _ in range(400)]
    bad = ["!! ".join(words(rng, 60)).upper() for _ in range(100)]
    features = quality.text_features(pa.array(good + bad))
    model = quality.fit_nonnegative(features[:200], features[200:], prior=2 / 3)
    scores = model.scores(features)
    assert (scores[:400] >= 0.5).mean() > 0.97 and (scores[400:] < 0.5).mean() > 0.97
    odd = model.scores(quality.text_features(pa.array(ODD_TEXTS, pa.string())))
    assert len(odd) == len(ODD_TEXTS) and np.isfinite(odd).all()


def test_quality_is_learned_if_every_document_has_a_label(spark):
    rng = random.Random(4)
    texts = [" ".join(words(rng, 60)).capitalize() + "." if n % 2 else "!! ".join(words(rng, 60)).upper() for n in range(400)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality.train(documents, documents.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")))
    good = model.scores(quality.text_features(pa.array(texts))) >= 0.5
    assert (good == (np.arange(400) % 2 == 1)).mean() > 0.97


def test_quality_needs_labels_of_good_documents_only(spark):
    rng = random.Random(6)
    share = [n % 10 < 4 for n in range(1500)]
    texts = [" ".join(words(rng, 60)).capitalize() + "." if good else "!! ".join(words(rng, 60)).upper() for good in share]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality.train(documents, documents.where("doc_id % 10 < 2").selectExpr("doc_id", "1 AS quality"))
    assert abs(model.prior - 0.4) < 0.1
    assert ((model.scores(quality.text_features(pa.array(texts))) >= 0.5) == np.array(share)).mean() > 0.97


def test_held_out_quality_accuracy(spark):
    found = queries.quality_scores(spark, data_dir("sf0.1")).join(read_table(spark, data_dir("sf0.1"), "labels"), "doc_id")
    held = found.where("held_out AND quality IS NOT NULL").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert held > 0.98


def test_toxicity_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    apart = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(documents, labels.where(~apart))
    scored = documents.join(labels.where(apart), "doc_id").select("toxic", toxicity.toxicity_score(F.col("text"), model).alias("s"))
    right = scored.agg(F.avg(((F.col("s") >= 0.5).cast("int") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.95
    odd = model.scores(pa.array(ODD_TEXTS, pa.string()))
    assert len(odd) == len(ODD_TEXTS) and np.isfinite(odd).all()


def test_long_texts_are_left_out_of_the_toxicity_sample(spark, monkeypatch):
    documents = spark.createDataFrame([(n, "word " * n, "en") for n in range(1, 9)], "doc_id long, text string, lang string")
    labels = documents.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    sizes = []
    monkeypatch.setattr(toxicity, "fit", lambda rows, buckets, toxic, language: sizes.extend(np.bincount(rows).tolist()))
    toxicity.train(documents, labels, words=5)
    assert sorted(sizes) == [1, 2, 3, 4, 5]


def test_classifiers_without_labels_still_score(spark):
    documents = spark.createDataFrame([(1, "a b", None), (2, None, "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for module, score in ((quality, quality.quality_score), (toxicity, toxicity.toxicity_score)):
        model = module.train(documents, labels)
        found = [r[0] for r in documents.select(score(F.col("text"), model)).collect()]
        assert len(found) == 2 and all(0 <= s <= 1 for s in found)


PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href="/">Home</a></nav>
<div id="top">Big sale of the week for all our dear customers now</div><script>var a = "</p><article>";</script>
{body}<div class="ad">Buy &amp; go</div><footer>&copy; us</footer></body></html>"""


def test_page_text_keeps_what_is_the_pages_own(spark):
    own = [f"<div class='story'><p>Story {n} &lt;&eacute;&gt;<br>goes\n on <b>here</b> {'x' * n}</p><p>End {n}</p></div>" for n in range(9)]
    bodies = [*own, "<article><h1>Same</h1><p>copy<aside>no</aside> of it</article>"] + ["<article><h1>Same</h1>copy</article>"] * 2
    rows = [(n, f"https://h.example/{n}", PAGE.format(body=b)) for n, b in enumerate(bodies)] + [(98, None, None), (99, "x", "<p")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("places", F.lit(1)).withColumn("row", F.lit(2))
    found = {r["page_id"]: r["main_text"] for r in page_text.extract_main_text(pages).collect()}
    assert found[3] == "Story 3 <é> goes on here xxx\n\nEnd 3"
    assert found[9] == "Same\n\ncopy\n\nof it" and found[10] == found[11] == "Same\n\ncopy"
    assert found[98] == "" and found[99] == "<p" and len(found) == len(rows)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<body class='home no-sidebar'><p>Text</p></body>", "Text"),
        ("<div class='has-sidebar layout'><p>Text</p><div class='left-sidebar'>Links</div></div>", "Text"),
        ("<article>Text<section id=comments><article class='comment-body'>Nice!</article>More</section>End</article>", "Text\n\nEnd"),
        ("<article>Text</article><article class='comment'><p>Nice!</p></article>", "Text"),
        ("<article class='post comments-open tag-menu'>Text</article>", "Text"),
        ("<article><p class='share'>Share<p>Text", "Text"),
        ("<article><p class=share>Share</p><p>Text</article>", "Text"),
        ("<ul><li class=ad>Buy<ul><li>now</ul>!<li>Text</ul>End", "Text\n\nEnd"),
        ("<table><tr><td class='ads'>Buy<td>Text</table>", "Text"),
        ("<div class='banner-page'><article>Text</article></div>", "Text"),
        ("<aside><article>Linked story</article></aside>", ""),
        ("<nav><div>a</div></div>b</nav>Text", "Text"),
    ],
)
def test_markup_decides_what_is_text(page, text):
    assert page_text.main_text(page, []) == text


def test_equal_pages_repeat_nothing(spark):
    body = "<div class='story'>" + " ".join(words(random.Random(1), 40)) + "</div>"
    pages = spark.createDataFrame([(n, f"http://h/{n}", body) for n in range(3)], "page_id long, url string, html string")
    found = page_text.extract_main_text(pages).collect()
    assert {r["main_text"] for r in found} == {body[19:-6]} and len(found) == 3
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def test_repeated_places_equal_a_search_of_all_windows(spark):
    rng, size = random.Random(4), page_text.PASSAGE_TOKENS
    bodies = [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(12)] + ["b a b b a a a b b b a b a b"] * 2
    rows = [(n % 2, n if n < 12 else 12, f"<p>{body}</p>") for n, body in enumerate(bodies)] + [(0, 12, f"<p>{bodies[12]}</p>")]
    having = {}
    for number, (host, _, page) in enumerate(rows):
        tokens = ["<body>", *page[3:-4].split()]
        for at in range(len(tokens) - size + 1):
            having.setdefault((host, *tokens[at : at + size]), []).append((number, at))
    want = {}
    for places in having.values():
        if len({rows[number][1] for number, _ in places}) > 1:
            for number, at in places:
                want.setdefault(rows[number][:2], set()).add(at)
    pages = spark.createDataFrame(rows, "host_id long, body_id long, html string")
    found = {(r["host_id"], r["body_id"]): set(r["places"]) for r in page_text.repeated_places(pages).collect()}
    assert found == want and len(want) > 5


def test_repeats_are_left_out_and_unique_text_stays_on_a_host_of_any_size(spark):
    rng = random.Random(7)
    notice, filler = " ".join(words(rng, 20)), "<!--" + "x" * 300_000 + "-->"
    own = [" ".join(words(rng, 12)) for _ in range(40)]
    copied = " ".join(words(rng, 400))
    bodies = [f"<div class='story'><p>{text}</p><p>{copied if n > 20 else text[::-1]}</p></div>" for n, text in enumerate(own)]
    bodies[3] += f"<div class='end'>{notice}</div>"
    bodies[17] += f"<div class='other'>{own[17][::-1]} {notice}</div>"
    rows = [(n, f"https://big.example/{n}", body + filler) for n, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["main_text"] for r in page_text.extract_main_text(pages).collect()}
    assert found[3] == f"{own[3]}\n\n{own[3][::-1]}"
    assert found[17] == f"{own[17]}\n\n{own[17][::-1]}\n\n{own[17][::-1]}"
    assert all(found[n] == own[n] for n in range(21, 40))


def test_fingerprints_tell_equal_edited_and_other_texts(spark):
    base = "One two three four five six. Seven eight!\nNine ten eleven\n\nTwelve thirteen."
    texts = [base, base, base.replace("Nine", "Zero"), base + " ", "other words " * 9, *ODD_TEXTS]
    rows = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    trees = rows.select("n", merkle.merkle_tree(F.col("text")).alias("tree"))
    first = trees.where("n = 0").select(F.col("tree").alias("a"))
    near = merkle.likeness(merkle.leaves(F.col("a")), merkle.leaves(F.col("tree")))
    changed = merkle.changed_paragraphs(F.col("a"), F.col("tree"))
    found = trees.join(first).select(
        "n", merkle.fingerprint(F.col("tree")).alias("f"), near.alias("near"), changed.alias("changed")
    )
    found = {r["n"]: r for r in found.collect()}
    assert found[0]["f"] == found[1]["f"] and found[1]["near"] == 1 and not found[1]["changed"]
    assert [(c["section"], c["paragraph"]) for c in found[2]["changed"]] == [(0, 1)] and 0.5 < found[2]["near"] < 1
    assert found[4]["near"] == 0
    assert len({r["f"] for r in found.values()}) == len({t or "" for t in texts})


def test_next_rows_follow_in_key_order(spark):
    keys = [-5, -5000, 0, 3, 3, 1023, 1024, 70_000_000, 2**62, None]
    rows = spark.createDataFrame([(k, f"t{n}") for n, k in enumerate(keys)], "k long, t string")
    found = merkle.with_next(rows, "k", ["t"]).collect()
    key_of = {f"t{n}": k for n, k in enumerate(keys)}
    following = sorted((r["k"], key_of[r["next_t"]]) for r in found if r["k"] is not None)
    ordered = sorted(k for k in keys if k is not None)
    assert following == sorted(zip(ordered, ordered[1:] + ordered[:1], strict=True))
    assert [r["next_t"] for r in found if r["k"] is None] == [None]


def test_messages_are_ordered_by_what_they_quote(spark):
    # Made-up mail: two replies to one message, one of them nested deeper, and odd rows.
    messages = [
        ("a", "list", 1, "Hello all\nWho is coming?"),
        ("b", "list", 2, "Ann wrote:\n> hello  ALL\n> Who is coming?\n\nI am."),
        ("c", "list", 3, "> > Who is coming?\n> I am.\nMe too"),
        ("d", "list", 4, "> Who is coming?\nNot me"),
        ("e", "other", 5, "> I am.\nNew list"),
        ("f", "list", 6, None),
        (None, None, None, "> I am."),
    ]
    rows = spark.createDataFrame(messages, "message_id string, channel string, sent long, text string")
    found = {r["message_id"]: r for r in quotes.conversations(rows.withColumn("depth", F.lit(0))).collect()}
    assert {k: (r["conversation_id"], r["reply_to"], r["depth"]) for k, r in found.items()} == {
        "a": ("a", None, 0), "b": ("a", "a", 1), "c": ("a", "b", 2), "d": ("a", "a", 1),
        "e": ("e", None, 0), "f": ("f", None, 0), None: (None, None, 0),
    }
    assert found["b"]["own_text"] == "I am." and found["c"]["own_text"] == "Me too" and found["c"]["levels"] == 2


def test_quotes_link_to_the_latest_writer_wrapped_anew_or_deeper(spark):
    # Made-up mail: a frequent line, a quote with other line ends, and a reply to a message that is missing.
    messages = [
        ("a", 1, "Thanks"),
        ("b", 2, "Thanks"),
        ("c", 3, "> Thanks\nWelcome"),
        ("d", 4, "The meeting is moved to\nThursday at nine."),
        ("e", 5, "> The meeting is\n> moved to Thursday\n> at nine.\n\nFine"),
        ("f", 6, "> Nobody has this\n> > Fine\n> > > Thanks\nLate"),
    ]
    rows = spark.createDataFrame(messages, "message_id string, sent long, text string").withColumn("channel", F.lit("list"))
    found = {r["message_id"]: r["reply_to"] for r in quotes.conversations(rows).collect()}
    assert found == {"a": None, "b": None, "c": "b", "d": None, "e": "d", "f": "e"}


def test_a_message_that_was_sent_again_may_quote_a_reply_to_itself(spark):
    # Made-up mail: the second copy of x quotes the reply y.
    messages = [("x", 1, "Lunch?"), ("y", 2, "> Lunch?\nAt noon"), ("x", 5, "> At noon\nLunch?"), ("z", 6, "> Lunch?\nYes")]
    rows = spark.createDataFrame(messages, "message_id string, sent long, text string").withColumn("channel", F.lit("list"))
    found = {(r["message_id"], r["sent"]): (r["conversation_id"], r["reply_to"], r["depth"]) for r in quotes.conversations(rows).collect()}
    assert found == {("x", 1): ("x", None, 0), ("y", 2): ("x", "x", 1), ("x", 5): ("x", "y", 2), ("z", 6): ("x", "x", 3)}
    assert quotes.conversations(rows.limit(0)).count() == 0


def test_sources_of_frequent_passages_are_the_same_in_slices(spark):
    rng = random.Random(9)
    rows = [(n, rng.randrange(150), int(rng.random() < 0.9), rng.choice([1, 1, 1, 2]), 1) for n in range(400)]
    want = {}
    for n, sent, level, passage, _ in rows:
        writers = [(s, i) for i, s, own, p, _ in rows if own == 0 and p == passage and s < sent]
        if level and writers:
            want[n] = max(writers)
    passages = spark.createDataFrame(rows, "id long, sent long, level int, passage long, size int")
    for slice_rows in (7, 10_000):
        found = quotes.with_sources(passages, slice_rows, 1).collect()
        assert {r["id"]: tuple(r["source"]) for r in found} == want and len(found) == len(want)
