"""The corpus pipeline on a small corpus. All texts are made up for the tests."""

import random

import corpus_pipeline
from tests.llm.test_texts import words


def test_each_stage_removes_what_it_is_for(spark, tmp_path):
    rng = random.Random(8)
    good = [" ".join(words(rng, 80)).capitalize() + "." for _ in range(300)]
    bad = ["!! ".join(words(rng, 80)).upper() for _ in range(150)]
    toxic = [" ".join([*words(rng, 50), *["vile slur"] * 8, *words(rng, 20)]).capitalize() + "." for _ in range(100)]
    item = " ".join(words(rng, 40))
    texts = [*good, *bad, *toxic, good[0] + " More.", good[5], "Before. " + " ".join(words(rng, 50)) + " " + item, None]
    rows = [(n, text, "en", "web", len(text or "")) for n, text in enumerate(texts)]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame(
            [(n, int(not 300 <= n < 450), int(450 <= n < 550)) for n in range(550) if n % 3], "doc_id long, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame([(1, item), (2, None)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    kept = set(found) & set(range(300))
    assert len(kept) > 285 and len(set(found) & set(range(300, 550))) < 10
    assert len({0, 550} & set(found)) <= 1 and len({5, 551} & set(found)) <= 1 and 552 not in found
    assert all(r["exact"] and r["n_tokens"] == len(r["token_ids"]) for r in found.values())


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
