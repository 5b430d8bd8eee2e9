import json
from datetime import datetime, timezone

import pandas as pd
from ledgerline.plans import catalog, jobs
from ledgerline.sources.tables import read_table
from tests import row_statements as ref

RUN_TS = datetime(2025, 3, 17, tzinfo=timezone.utc)


def _feed_rows(folder):
    pdf = pd.read_parquet(f"{folder}/feed_lines.parquet")
    return sorted(pdf.to_dict("records"), key=lambda r: (r["feed_date"], r["source_file"], r["line_no"]))


def _stored_ids(folder):
    return set(pd.read_parquet(f"{folder}/raw_events.parquet")["event_id"].dropna())


def _expected_inserts(folder):
    stored = _stored_ids(folder)
    seen = {}
    for r in _feed_rows(folder):
        verdict, obj = ref.classify_line(r["line"])
        if verdict == "admitted" and obj["event_id"] not in seen:
            seen[obj["event_id"]] = (r["source_file"], r["line_no"], r["feed_date"])
    return {k: v for k, v in seen.items() if k not in stored}


def test_live_ingest_inserts_first_line_of_each_new_id_and_rerun_inserts_nothing(spark, small_dir):
    expected = _expected_inserts(small_dir)
    lake = catalog.lake_for(spark, small_dir, "test_live_ingest")
    feed = read_table(spark, small_dir, "feed_lines")
    inserted, report = jobs.ingest_live_feed(lake, feed, RUN_TS)
    got = {r["event_id"]: (r["source_file"], r["line_no"]) for r in inserted.collect()}
    assert got == {k: v[:2] for k, v in expected.items()}
    assert report.inserted == len(expected)
    # Same run time again: the load is replaced, not repeated.
    again, _ = jobs.ingest_live_feed(lake, feed, RUN_TS)
    assert again.count() == len(expected)
    assert lake.table("raw_events").count() == read_table(spark, small_dir, "raw_events").count() + len(expected)
    # A later run sees everything stored and inserts nothing.
    later, report2 = jobs.ingest_live_feed(lake, feed, datetime(2025, 3, 18, tzinfo=timezone.utc))
    assert later.count() == 0 and report2.inserted == 0


def test_backfill_by_day_equals_one_load(spark, small_dir):
    expected = _expected_inserts(small_dir)
    rows = catalog.backfill_by_day(spark, small_dir).collect()
    got = {r["event_id"]: r for r in rows}
    assert set(got) == set(expected)
    for eid, r in got.items():
        day = expected[eid][2]
        assert r["feed_date"] == day
        assert r["ingested_at"] == datetime(day.year, day.month, day.day) + pd.Timedelta(days=1)


def test_raw_insert_outcomes(spark, small_dir):
    stored = _stored_ids(small_dir)
    outcomes = {(r["source_file"], r["line_no"]): r["outcome"] for r in catalog.raw_insert_if_absent(spark, small_dir).collect()}
    seen = set()
    for r in _feed_rows(small_dir):
        verdict, obj = ref.classify_line(r["line"])
        if verdict != "admitted":
            continue
        eid = obj["event_id"]
        want = "already_stored" if eid in stored else ("repeat_in_batch" if eid in seen else "inserted")
        seen.add(eid)
        assert outcomes[(r["source_file"], r["line_no"])] == want


def test_content_ids_match_ids_already_in_the_store(spark, small_dir):
    wrapped = catalog.content_event_id(spark, small_dir)
    stored = read_table(spark, small_dir, "raw_events").select("event_id")
    assert wrapped.join(stored, "event_id", "left_semi").count() > 0.8 * wrapped.count()
