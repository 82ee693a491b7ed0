"""Compaction of a streaming upsert's changelog, while the stream goes on."""

import pytest

from compare import spark_rows
from tablegate.operators.dedup import latest_per_key
from tablegate.session import new_work_dir
from tablegate.streaming import common
from tablegate.streaming.common import changelog_entries, compact_changelog, file_stream, read_changelog, superseded_epochs, write_epoch
from tablegate.streaming.curation import upsert_stream

ROWS = "id int, at timestamp, name string"


def entries(spark, *rows):
    return spark.sql("select * from values " + ", ".join(rows) + " as t(id, at, name)").selectExpr("id", "cast(at as timestamp) at", "name")


@pytest.fixture()
def log(spark):
    folder = new_work_dir(spark, "log") + "/changelog"
    write_epoch(entries(spark, "(1, '2024-01-02', 'first')", "(2, null, 'undated')", "(3, '2024-01-01', 'c')"), folder, 0)
    write_epoch(entries(spark, "(1, '2024-01-02', 'zz tie, stored later')", "(2, '2024-01-05', 'dated')", "(1, '2023-01-01', 'late')"), folder, 11)
    return folder


def test_compaction_keeps_what_readers_saw(spark, log):
    before, count = spark_rows(read_changelog(spark, log, "id", "at")), changelog_entries(spark, log).count()
    compacted = compact_changelog(spark, log, "id", "at")
    assert {r.id: (r.name, r.replaced) for r in compacted.collect()} == {1: ("first", 2), 2: ("dated", 1), 3: ("c", 0)}
    assert sum(1 + r.replaced for r in compacted.collect()) == count
    assert spark_rows(read_changelog(spark, log, "id", "at")) == before and changelog_entries(spark, log).count() == 3
    again = compact_changelog(spark, log, "id", "at")
    assert spark_rows(again.drop("replaced")) == before and {r.replaced for r in again.collect()} == {0}
    assert len(superseded_epochs(spark, log)) == 2


def test_later_batches_count_after_compaction(spark, log):
    compact_changelog(spark, log, "id", "at")
    write_epoch(entries(spark, "(1, '2024-01-02', 'a tie')", "(3, '2025-01-01', 'newer')", "(4, '2024-01-01', 'new')"), log, 12)
    names = {1: "first", 2: "dated", 3: "newer", 4: "new"}
    assert {r.id: r.name for r in read_changelog(spark, log, "id", "at").collect()} == names
    assert {r.id: (r.name, r.replaced) for r in compact_changelog(spark, log, "id", "at").collect()} == {1: ("first", 1), 2: ("dated", 0), 3: ("newer", 1), 4: ("new", 0)}


def test_stopped_compaction_changes_nothing(spark, log, monkeypatch):
    before, write = spark_rows(read_changelog(spark, log, "id", "at")), common.write_table

    def stop(rows, target):
        rows.write.parquet(target.replace("/through", "/.through") + ".staging-1")
        raise KeyboardInterrupt

    monkeypatch.setattr(common, "write_table", stop)
    with pytest.raises(KeyboardInterrupt):
        compact_changelog(spark, log, "id", "at")
    assert spark_rows(read_changelog(spark, log, "id", "at")) == before and not superseded_epochs(spark, log)
    monkeypatch.setattr(common, "write_table", write)
    compact_changelog(spark, log, "id", "at")
    assert spark_rows(read_changelog(spark, log, "id", "at")) == before


def test_stream_goes_on_from_the_compacted_log(spark, sf):
    work = new_work_dir(spark, "upsert")
    users = spark.read.parquet(f"{sf}/user_records.parquet").select("id", "registration_dttm")
    first, second = users.randomSplit([0.5, 0.5], seed=2)
    run = lambda: upsert_stream(file_stream(spark, f"{work}/in", users.schema, max_files=1), f"{work}/job")
    first.repartition(2).write.parquet(f"{work}/in")
    run()
    compact_changelog(spark, f"{work}/job/changelog", "id", "registration_dttm")
    second.repartition(2).write.mode("append").parquet(f"{work}/in")
    assert spark_rows(run()) == spark_rows(latest_per_key(users, "id", "registration_dttm"))
