"""History, golden records, erasure, masking and value comparison, on made-up rows and by SQL."""

import hashlib
import hmac
import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_connection, spark_rows
from tablegate.functions.tokens import read_key, tokenised
from tablegate.operators.asof import attach_state
from tablegate.operators.history import merge_versions
from tablegate.operators import history
from tablegate.plans import comparison, people
from tablegate.session import new_work_dir
from tablegate.sources import replace
from tablegate.sources.sinks import write_text_document

START = datetime(2024, 1, 1)
VERSIONS = "id int, at timestamp, name string"


def versions(frame):
    return {(r.id, r.valid_from and (r.valid_from - START).days, r.valid_to and (r.valid_to - START).days, r.name) for r in frame.collect()}


def batch(spark, *rows):
    return spark.createDataFrame([(key, None if day is None else START + timedelta(days=day), name) for key, day, name in rows], VERSIONS)


def test_late_row_splits_a_version(spark):
    first = merge_versions(None, batch(spark, (1, 10, "a"), (1, 30, "b"), (2, 5, "x"), (None, 1, "-"), (2, None, "-")), "id", "at").checkpoint()
    assert versions(first) == {(1, 10, 30, "a"), (1, 30, None, "b"), (2, 5, None, "x")}
    late = batch(spark, (1, 20, "late"), (1, 30, "other"), (2, 7, "y"))
    second = merge_versions(first, late, "id", "at").checkpoint()
    assert versions(second) == {(1, 10, 20, "a"), (1, 20, 30, "late"), (1, 30, None, "b"), (2, 5, 7, "x"), (2, 7, None, "y")}
    assert versions(merge_versions(second, late, "id", "at")) == versions(second)


def test_one_busy_id_spreads_over_ranges(spark):
    days = list(range(2000))
    random.Random(1).shuffle(days)
    rows = batch(spark, *((7, day, str(day)) for day in days), (8, 1, "z")).repartition(9)
    merged = merge_versions(None, rows, "id", "at")
    assert versions(merged) == {(7, day, day + 1 if day < 1999 else None, str(day)) for day in days} | {(8, 1, None, "z")}


def test_events_get_the_state_of_their_moment(spark):
    rng = random.Random(2)
    at = lambda: rng.choice([None, *(START + timedelta(hours=h) for h in range(0, 200, 4))])
    # One busy key, keys without states, missing keys and times, repeated rows.
    states = [(rng.choice([1, 1, 1, 2, 3, None]), at(), rng.choice(["a", "b", None])) for _ in range(60)]
    events = [(n, rng.choice([1, 1, 1, 2, 3, 4, None]), at()) for n in range(300)]
    events += events[:5]
    found = attach_state(
        spark.createDataFrame(events, "event int, key int, at timestamp"), spark.createDataFrame(states + states[:9], "key int, at timestamp, name string"), "key", "at"
    ).collect()
    assert sorted((r.event, r.key, r.at) for r in found if r.key and r.at) == sorted(e for e in events if e[1] and e[2]) and len(found) == len(events)
    for r in found:
        times = [time for key, time, _ in states if r.at and time and key == r.key and key and time <= r.at]
        assert (r.state and r.state["at"]) == (max(times) if times else None)
        assert not times or (r.key, r.state["at"], r.state["name"]) in states


def test_state_times_of_events_match_sql(spark, data_root):
    for scale in ("sf0.001", "odd"):
        found = people.attach_user_state_to_events(spark, f"{data_root}/{scale}")
        assert_same(found.drop("country", "title", "salary"), duck_connection(f"{data_root}/{scale}"), people.STATE_TIMES_OF_EVENTS_SQL)


def test_history_spans_match_sql(spark, sf):
    history = people.maintain_user_history(spark, sf)
    assert_same(history.select("id", "valid_from", "valid_to"), duck_connection(sf), people.VALIDITY_SPANS_SQL)


def test_golden_record_takes_each_field_by_itself(spark):
    rng = random.Random(4)
    pick = lambda *values: rng.choice(values)
    rows = [
        (pick(None, *(START + timedelta(days=d) for d in range(4))), pick(None, 1, 2, 3, 4), pick(None, "", "  ", "a", "é ", "z"), pick(None, math.nan, 0.0, 2.5))
        for _ in range(120)
    ]
    identity = {1: 1, 2: 1, 3: 3, 4: 4}
    expected = {}
    for name in set(identity.values()):
        mine = [r for r in rows if r[1] and identity[r[1]] == name]
        rank = lambda time: (time is not None, time or START)
        best = lambda at, usable: max(((rank(r[0]), r[at]) for r in mine if usable(r[at])), default=(None, None))[1]
        expected[name] = (
            max((r[0] for r in mine if r[0]), default=None),
            best(2, lambda v: v is not None and v.strip(" ") != ""),
            best(3, lambda v: v is not None and not math.isnan(v)),
        )
    users = spark.createDataFrame(rows, "registration_dttm timestamp, id int, title string, salary double")
    linked = spark.createDataFrame([(i, name, 9) for i, name in identity.items()], "id int, identity int, group_size long")
    found = people.golden_records(users.repartition(5), linked).collect()
    assert {r.identity: (r.last_registration, r.title, r.salary) for r in found} == expected


@pytest.fixture()
def stored(spark):
    """A made-up table of five files, one of them left hidden by a stopped run."""
    folder = new_work_dir(spark, "erase") + "/table"
    rows = spark.range(100).select(F.col("id").cast("int"), F.concat(F.lit("name"), "id").alias("cc_mod", metadata={"tag": "t"}))
    rows = rows.unionByName(rows.limit(1).select(F.lit(None).cast("int").alias("id"), "cc_mod"))
    rows.repartitionByRange(4, "id").write.parquet(folder)
    rows.where("id < 10").coalesce(1).write.parquet(f"{folder}/.left-over")
    return folder


def held_ids(spark, folder):
    return sorted(r.id for r in spark.read.parquet(folder).where("id is not null").collect())


def test_erasure_reaches_every_file(spark, stored):
    asked = spark.createDataFrame([(n,) for n in (*range(0, 30), 5, 71, 1000, 2**40 + 50, None)], "id long")
    report = people.erase_users(stored, asked).first()
    assert tuple(report) == (41, 33, 2)
    left = [n for n in range(30, 100) if n != 71]
    assert held_ids(spark, stored) == left and spark.read.parquet(stored).count() == len(left) + 1
    assert held_ids(spark, f"{stored}/.left-over") == []
    assert spark.read.parquet(stored).schema["cc_mod"].metadata == {"tag": "t"}
    assert people.erase_users(stored, asked).first().rows_erased == 0


def test_stopped_erasure_loses_nobody_else(spark, stored, monkeypatch):
    asked = spark.createDataFrame([(n,) for n in range(0, 100, 3)], "id long")
    others = [n for n in range(100) if n % 3]
    rename, done = replace.rename_over, []

    def stop_at_third(*arguments):
        if len(done) == 2:
            raise KeyboardInterrupt
        done.append(rename(*arguments))

    monkeypatch.setattr(replace, "rename_over", stop_at_third)
    with pytest.raises(KeyboardInterrupt):
        people.erase_users(stored, asked)
    assert [n for n in held_ids(spark, stored) if n % 3] == others
    monkeypatch.setattr(replace, "rename_over", rename)
    people.erase_users(stored, asked)
    assert held_ids(spark, stored) == others
    files = [r.file_path for r in replace.stored_files(spark, stored).collect()]
    assert all(not [n for n in held_ids(spark, f) if n % 3 == 0] for f in files)


def test_erased_table_matches_sql(spark, sf):
    assert_same(people.erase_users_on_request(spark, sf), duck_connection(sf), people.USERS_AFTER_ERASURE_SQL)


def test_tokens_are_keyed_hashes(spark):
    secret = "made up for this test, not a real key"
    uri = new_work_dir(spark, "key")
    write_text_document(spark, secret, uri)
    rows = spark.createDataFrame([(1, "é", "kept"), (None, "", "kept"), (3, None, "kept"), (1, "É ", "kept")], "id int, email string, title string")
    masked = tokenised(rows, ["id", "email"], read_key(spark, uri))
    expect = lambda column, value: hmac.new(hashlib.sha256(secret.encode()).digest(), f"{column}:{value}".encode(), "sha256").hexdigest()
    assert [tuple(r) for r in masked.collect()] == [
        (expect("id", 1), expect("email", "é"), "kept"), (None, "", "kept"), (expect("id", 3), None, "kept"), (expect("id", 1), expect("email", "É "), "kept"),
    ]
    plan = masked._jdf.queryExecution().toString()
    assert secret not in plan and hashlib.sha256(secret.encode()).hexdigest() not in plan.lower()
    with pytest.raises(ValueError) as refused:
        write_text_document(spark, "short", f"{uri}-short")
        read_key(spark, f"{uri}-short")
    assert "short" not in str(refused.value).replace(f"{uri}-short", "")


def test_value_shifts_match_plain_counts(spark):
    rng = random.Random(9)
    make = lambda n, texts: [(rng.choice([None, START, START + timedelta(days=1)]), rng.choice(texts), rng.choice([None, math.nan, 0.0, -0.0, 1.5])) for _ in range(n)]
    old, new = make(70, [None, "", "a", "A", "x" * 99, "x" * 98]), make(40, ["a", "new", "x" * 99])
    schema = "at timestamp, name string, salary double"
    expected = {}
    for at, column in enumerate(("at", "name", "salary")):
        clean = [[0.0 if r[at] == 0 else r[at] for r in rows if r[at] is not None and r[at] == r[at]] for rows in (old, new)]
        a, b = map(Counter, clean)
        expected[column] = (
            1 - a.total() / len(old), 1 - b.total() / len(new), sum(n for v, n in b.items() if v not in a) / b.total(),
            sum(abs(a[v] / a.total() - b[v] / b.total()) for v in a | b) / 2,
        )
    frames = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    for r in comparison.compare_values(*frames).collect():
        assert tuple(r)[1:] == pytest.approx(expected[r.column_name])
    nothing = comparison.compare_values(frames[0], frames[1].limit(0)).collect()
    assert len(nothing) == 3 and all(r.new_null_share is None and r.unseen_share is None and r["shift"] is None for r in nothing)
    assert spark_rows(comparison.compare_values(*frames).select("shift")).keys() == spark_rows(comparison.compare_values(*frames[::-1]).select("shift")).keys()


def test_only_times_are_sorted_to_end_versions(spark, monkeypatch):
    # Made-up registrations for the test.
    batch = spark.createDataFrame([(1, 10, "a"), (1, 20, "b"), (2, 5, "c")], "id int, at int, title string")
    seen, with_next = [], history.with_next
    monkeypatch.setattr(history, "with_next", lambda rows, *names: seen.append(rows.columns) or with_next(rows, *names))
    found = history.merge_versions(None, batch, "id", "at").collect()
    assert sorted(tuple(r) for r in found) == [(1, 10, 20, "a"), (1, 20, None, "b"), (2, 5, None, "c")]
    assert seen == [["id", "valid_from"]]


def test_golden_record_of_a_single_id_is_not_regrouped(spark):
    # Made-up users for the test; 1 and 2 are one person.
    users = spark.createDataFrame([(1, 1, "a", -0.0), (2, 2, " ", 0.0), (3, 1, "c", None)], "id int, registration_dttm int, title string, salary double")
    linked = spark.createDataFrame([(1, 1, 2), (2, 1, 2), (3, 3, 1)], "id int, identity int, group_size long")
    found = people.golden_records(users, linked)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 2, 2, "a", 0.0), (3, 1, 1, "c", None)]
    assert "Union" in found._jdf.queryExecution().optimizedPlan().toString()
