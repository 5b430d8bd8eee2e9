"""The ready-to-run jobs on small tables with odd rows, against plain versions. All texts are made up for the tests."""

import hashlib

from ledgerline.llm import queries

TEXTS = ["One two three. Four five six seven eight nine.\n\nTen eleven", "", None, "Ten eleven", "Ten eleven", "é" * 9, "a b " * 5000]


def written(spark, tmp_path, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    documents.selectExpr("doc_id", "text", "'x' AS next", "1 AS hi").write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_fingerprints_of_documents_and_their_edits(spark, tmp_path):
    rows = [(7 * n, text) for n, text in enumerate(TEXTS)]
    found = {r["doc_id"]: r for r in queries.merkle_fingerprints(spark, written(spark, tmp_path, rows)).collect()}
    assert len(found) == len(rows)
    by_text = {}
    for n, (key, text) in enumerate(rows):
        text, following = text or "", rows[(n + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited, row = text[: len(text) - half] + following[:half], found[key]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, row["fingerprint"]) == row["fingerprint"]
        assert (row["fingerprint"] == row["edited_fingerprint"]) == (text == edited)

        def leaves(fingerprint):
            digits = fingerprint.split(":")[1].replace(".", "").replace(",", "")
            return {digits[i : i + 8] for i in range(0, len(digits), 8)}

        pairs = ((row["edited_fingerprint"], row["near_edited"]), (found[rows[(n + 1) % len(rows)][0]]["fingerprint"], row["near_next"]))
        for other, near in pairs:
            a, b = leaves(row["fingerprint"]), leaves(other)
            assert near == (2 * len(a & b) / (len(a) + len(b)) if a or b else 1)
    assert len(set(by_text.values())) == len(by_text)


def test_fingerprints_of_no_documents(spark, tmp_path):
    assert queries.merkle_fingerprints(spark, written(spark, tmp_path, [])).count() == 0
