"""Deliveries that are easy to get wrong: odd export lines, ties, broken files and late files."""

import os
import time

import pytest
from pyspark.sql import functions as F

from tablegate.functions.exports import parse_csv_lines, parse_json_lines
from tablegate.functions.rows import row_digest
from tablegate.operators.conform import _salary_number
from tablegate.operators.contracts import audit_files
from tablegate.operators.merge import upsert_latest
from tablegate.plans.curate import contract_v1
from tablegate.plans.landing import curate_routed_files
from tablegate.plans.reports import column_profile
from tablegate.streaming.common import file_stream, run_to_end
from tablegate.streaming.curation import dedup_within_watermark


def test_csv_lines(spark):
    # Made-up export lines: long quoted text, an empty first field, and numbers that only Java reads.
    tail = ",1,A,B,a@example.com,F,10.0.0.1,4000,Peru,1/2/1990,{},Clerk,{}"
    lines = [
        tail.format("50.5", '"' + 'long, "" text ' * 2500 + '"'), tail.format("50000d", ""), tail.format("0x1p3", ""),
        tail.format("NaN", "x"), tail.format("1", "x,y"), "a;b",
    ]
    rows = parse_csv_lines(spark.createDataFrame([(n, line) for n, line in enumerate(lines)], "n int, line string")).orderBy("n").collect()
    assert [r.status for r in rows] == ["row", "quarantine", "quarantine", "row", "quarantine", "quarantine"]
    assert [r.reason for r in rows][4:] == ["field_count", "field_count"]
    assert rows[0].registration_dttm is None and rows[0].comments == 'long, " text ' * 2500


def test_json_lines_hold_one_object(spark):
    good = ['{"id": 1}', '{"id": 1, "salary": NaN}']
    bad = ['{"id": 1} trailing', '{"id": 1}{"id": 2}', '{"id": 1}, {"id": 2}', '{"id": 1, "salary": Infinity}', '{"id": 1}, "x": 2', "[1]"]
    rows = parse_json_lines(spark.createDataFrame([(n, line) for n, line in enumerate(good + bad)], "n int, line string")).orderBy("n").collect()
    assert [r.status for r in rows] == ["row"] * 2 + ["quarantine"] * 6


def test_conformed_salary_is_a_number(spark):
    rows = spark.createDataFrame([("12f",), ("50,000d",), ("116,463.34",), ("",), (None,)], "s string")
    assert [r[0] for r in rows.select(_salary_number(F.col("s"))).collect()] == [None, None, 116463.34, None, None]


@pytest.mark.parametrize(("stored", "new", "kept"), [("a", "z", "a"), ("z", "a", "z")])
def test_stored_row_wins_ties(spark, stored, new, kept):
    table = lambda text, extra: spark.createDataFrame([(1, 5, text), *extra], "id int, registration_dttm int, v string")
    merged = upsert_latest(table(stored, [(2, None, "old"), (4, 1, "same")]), table(new, [(2, 1, "new"), (3, None, "added")]))
    assert {(r.id, r.v) for r in merged.collect()} == {(1, kept), (2, "new"), (3, "added"), (4, "same")}


def test_broken_file_doesnt_end_the_audit(spark, scratch):
    spark.range(5).coalesce(1).write.parquet(scratch)
    with open(os.path.join(scratch.removeprefix("file://"), "part-broken.parquet"), "wb") as file:
        file.write(b"PAR1 cut short")
    verdicts = {r.verdict for r in audit_files(spark, scratch, spark.range(1).schema).collect()}
    assert verdicts == {"pass", "unreadable"}


def test_late_files_and_rows_are_kept(spark, scratch):
    # Two files, the second modified ten days before the first and holding much older rows.
    rows = spark.createDataFrame([(n, None, 1.0) for n in range(4)], "id int, registration_dttm timestamp, salary double")
    old = F.when(F.col("id") < 3, F.to_timestamp(F.lit("2020-01-01 00:00:00")))
    schema, names = rows.schema, []
    for turn in range(2):
        rows.withColumn("id", F.col("id") + 2 * turn).withColumn("registration_dttm", old if turn else F.lit(None).cast("timestamp")).coalesce(1).write.mode(
            "append"
        ).parquet(f"{scratch}/in")
        folder = f"{scratch.removeprefix('file://')}/in"
        new = [f for f in os.listdir(folder) if f.endswith(".parquet") and f not in names]
        names += new
        if turn:
            os.utime(f"{folder}/{new[0]}", (time.time() - 10 * 86400,) * 2)
        stream = dedup_within_watermark(file_stream(spark, f"{scratch}/in", schema, max_files=1))
        run_to_end(
            stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start(f"{scratch}/out")
        )
    assert spark.read.parquet(f"{scratch}/out").count() == 7  # of 8 rows, one repeats


def test_row_digests_tell_rows_apart(spark):
    # Made-up rows: null against '', values that move to the next column, and one microsecond.
    rows = spark.sql(
        "select * from values ('x', null, 1), (null, 'x', 1), ('x', '', 1), ('', 'x', 1), ('1:x', null, 1), ('x', null, 2) as t(a, b, us)"
    ).select("a", "b", F.timestamp_micros("us").alias("at"))
    assert rows.select(row_digest(rows).alias("d")).distinct().count() == 6
    same = spark.sql("select * from values (0.0D), (-0.0D) as t(x)")
    assert same.select(row_digest(same).alias("d")).distinct().count() == 1


def test_profile_counts_instants_and_lists_columns_of_empty_tables(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Made-up hours around the end of daylight saving, when local time repeats.
        hours = spark.range(6).select(F.timestamp_seconds(F.lit(1730606400) + F.col("id") * 3600).alias("at"), F.lit("").alias("text"))
        at, text = column_profile(hours).orderBy("position").collect()
        assert (at.rows, at.distinct_values, at.empty_strings) == (6, 6, None)
        assert (text.rows, text.distinct_values, text.empty_strings) == (6, 1, 6)
        assert [tuple(r)[2:] for r in column_profile(hours.limit(0)).orderBy("position").collect()] == [(0, 0, None, 0), (0, 0, 0, 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_files_routed_to_curation_are_curated(spark, sf, scratch):
    contract = contract_v1(spark, sf)
    users = spark.read.parquet(f"{sf}/user_records.parquet").where("id <= 20")
    users.write.parquet(f"{scratch}/a.parquet")
    # Made-up export lines for the test; the last one is malformed.
    spark.createDataFrame([('{"id": 7001, "title": "Clerk"}',), ("{",)], "value string").write.text(f"{scratch}/b.json")
    users.limit(1).write.parquet(f"{scratch}/c.parquet")
    routed = spark.createDataFrame(
        [("a.parquet", "parquet", "curate"), ("b.json", "json", "curate"), ("c.parquet", "parquet", "redelivered")],
        "path string, file_format string, action string",
    )
    curated = curate_routed_files(routed, contract, scratch, f"{scratch}/out")
    assert curated.count() == users.distinct().count() + 1
    assert curated.where("id = 7001 and title = 'Clerk' and cc_mod is null").count() == 1
