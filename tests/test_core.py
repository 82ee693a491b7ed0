"""Operators of the curation job: reads, writes, rename, tag, dedup, contracts."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegate import (
    ContractViolation,
    distinct_rows,
    export_contract,
    filter_id_threshold,
    load_contract,
    read_table,
    rename_column,
    require_schema,
    sql_view,
    tag_column,
    validate_schema,
    write_table,
)
from tablegate.operators.contracts import lint_registry, parse_contract
from tablegate.plans.curate import contract_v1, curate, run_cli
from tablegate.sources.sinks import TargetExists

TAG = {"tag": "this column has been modified"}


@pytest.fixture(scope="module")
def users(spark, sf):
    return spark.read.parquet(f"{sf}/user_records.parquet")


@pytest.fixture(scope="module")
def v1(spark, sf):
    return contract_v1(spark, sf)


def _rules(df, contract):
    return sorted((r["rule"], r["column_name"]) for r in validate_schema(df, contract).collect())


def test_unknown_format_is_refused(spark, sf):
    with pytest.raises(ValueError):
        read_table(spark, f"{sf}/user_records.parquet", "PARQUET")


def test_write_refuses_existing_target_and_leaves_it(spark, users, scratch):
    write_table(users.limit(10), scratch)
    with pytest.raises(TargetExists):
        write_table(users, scratch)
    assert spark.read.parquet(scratch).count() == 10


def test_empty_input_writes_its_schema(spark, users, scratch):
    write_table(users.limit(0), scratch)
    back = spark.read.parquet(scratch)
    assert back.count() == 0 and back.columns == users.columns
    assert all(f.nullable for f in back.schema.fields)


def test_file_cap_is_an_upper_bound(spark, users, scratch):
    write_table(users.repartition(8), scratch, max_files=2)
    assert 1 <= len(spark.read.parquet(scratch).inputFiles()) <= 2
    with pytest.raises(ValueError):
        write_table(users, scratch + "_zero", max_files=0)


def test_rename_keeps_position_and_refuses_bad_names(users):
    out = rename_column(users, "cc", "cc_mod")
    assert out.columns[7] == "cc_mod" and out.dtypes[7] == ("cc_mod", "string")
    with pytest.raises(ValueError):
        rename_column(users, "nope", "x")
    with pytest.raises(ValueError):
        rename_column(users, "cc", "email")


def test_tag_replaces_or_merges_metadata(spark):
    df = spark.createDataFrame([(1, "a")], "id int, `a.b` string")
    df = df.select("id", F.col("`a.b`").alias("a.b", metadata={"old": 1}))
    replaced = tag_column(df, "a.b")
    assert replaced.schema["a.b"].metadata == TAG and replaced.columns == ["id", "a.b"]
    merged = tag_column(df, "a.b", replace=False)
    assert merged.schema["a.b"].metadata == {"old": 1, **TAG}
    assert replaced.schema["id"].metadata == {}


def test_tag_survives_dedup_and_parquet(spark, users, scratch):
    tagged = tag_column(rename_column(users, "cc", "cc_mod"), "cc_mod")
    write_table(distinct_rows(tagged), scratch)
    back = spark.read.parquet(scratch)
    assert back.schema["cc_mod"].metadata == TAG
    assert all(f.metadata == {} for f in back.schema.fields if f.name != "cc_mod")


def test_dedup_equalities(spark):
    # Made-up values for the test: NaN, signed zeros, nulls, case and space variants.
    d = spark.createDataFrame([(float("nan"),), (float("nan"),), (0.0,), (-0.0,), (None,), (None,)], "x double")
    assert distinct_rows(d).count() == 3
    s = spark.createDataFrame([("a",), ("A",), ("a ",), ("",), (None,)], "x string")
    assert distinct_rows(s).count() == 5
    nested = spark.createDataFrame([([1], (1,)), ([1], (1,))], "a array<int>, b struct<x:int>")
    assert distinct_rows(nested).count() == 1


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-3, 3), st.sampled_from(["a", "A", "", None])), max_size=30))
def test_dedup_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "k int, s string")
    once = distinct_rows(df)
    assert sorted(map(tuple, distinct_rows(once).collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    assert once.count() == len(set(rows))


def test_filter_is_inclusive_and_refuses_text(spark):
    df = spark.createDataFrame([(-1,), (0,), (1,), (1,), (2,), (5,), (None,)], "id int")
    assert filter_id_threshold(df, 2).count() == 5
    with pytest.raises(TypeError):
        filter_id_threshold(df, "0 OR 1=1")


def test_sql_view_binds_values(spark, users):
    out = sql_view(spark, users, "v_users", "SELECT * FROM v_users WHERE id <= :bound", bound=100)
    assert out.count() == users.where("id <= 100").count()
    with pytest.raises(Exception):
        sql_view(spark, users, "v_users", "SELECT * FROM v_users WHERE id <= :bound", bound="0 OR 1=1").count()


def test_verdict_matrix(spark, users, v1):
    assert _rules(users, v1) == []
    assert _rules(users.limit(0), v1) == []
    assert _rules(users.select(*reversed(users.columns)), v1) == []
    assert _rules(users.withColumn("id", F.coalesce("id", F.lit(0))), v1) == []
    assert _rules(users.select(*[F.col(c).alias(c, metadata={"k": 1}) if c == "cc" else F.col(c) for c in users.columns]), v1) == []
    assert _rules(users.withColumnRenamed("cc", "CC"), v1) == [("extra", "CC"), ("missing", "cc")]
    assert _rules(users.drop("comments"), v1) == [("count", None), ("missing", "comments")]
    assert _rules(users.withColumn("phone", F.lit("x")), v1) == [("count", None), ("extra", "phone")]
    assert _rules(users.withColumn("id", F.col("id").cast("bigint")), v1) == [("type", "id")]
    assert _rules(users.withColumn("birthdate", F.to_date("birthdate", "M/d/yyyy")), v1) == [("type", "birthdate")]
    assert _rules(users.withColumn("registration_dttm", F.col("registration_dttm").cast("timestamp_ntz")), v1) == [("type", "registration_dttm")]
    with pytest.raises(ContractViolation):
        require_schema(users.drop("cc"), v1)


@settings(max_examples=10, deadline=None)
@given(st.permutations(list(range(13))))
def test_column_order_never_changes_a_verdict(spark, users, v1, order):
    cols = [users.columns[i] for i in order]
    assert _rules(users.select(*cols), v1) == []
    assert _rules(users.select(*cols).drop("email"), v1) == [("count", None), ("missing", "email")]


def test_table_passes_its_exported_contract(spark, users, scratch):
    export_contract(users, scratch)
    assert _rules(users, load_contract(spark, scratch)) == []
    with pytest.raises(TargetExists):
        export_contract(users, scratch)


def test_contract_documents_are_checked(spark):
    with pytest.raises(ValueError):
        parse_contract('{"type":"struct","fields":[{"name":"id","type":"int","nullable":true,"metadata":{}}]}')
    with pytest.raises(ValueError):
        parse_contract('{"type":"struct","fields":[{"name":"a","type":"string","nullable":true,"metadata":{}},'
                       '{"name":"a","type":"string","nullable":true,"metadata":{}}]}')
    nested = T.StructType([T.StructField("t", T.ArrayType(T.StringType())), T.StructField("d", T.DecimalType(10, 2))])
    assert parse_contract(nested.json()) == nested


def test_registry_lint_statuses(spark, sf):
    got = {r["dataset"]: r["status"] for r in lint_registry(spark.read.parquet(f"{sf}/schema_contracts.parquet")).collect()}
    assert got["userdata_typo"] == "unparseable" and got["userdata_empty"] == "empty"
    assert got["userdata_dupname"] == "repeated_name" and got["userdata_broken"] == "unparseable"
    assert got["userdata_ext"] == "ok"


def test_failed_gate_writes_nothing(spark, sf, v1, scratch):
    with pytest.raises(ContractViolation) as err:
        curate(spark, f"{sf}/user_records_drift.parquet", v1, scratch)
    assert len(err.value.violations) == 7
    from tablegate.session import path_exists

    assert not path_exists(spark, scratch)


def test_command_line_defaults_and_extras(spark, sf, users, scratch):
    from tablegate.sources.sinks import write_text_document

    write_table(users, f"{scratch}/in/userdata1.parquet")
    write_text_document(spark, users.schema.json(), f"{scratch}/config/expected_schema.json")
    out = run_cli(spark, [], f"{scratch}/in", f"{scratch}/config", f"{scratch}/out")
    assert out.count() == users.distinct().count()
    assert out.schema["cc_mod"].metadata == TAG
    again = run_cli(spark, ["userdata1.parquet", "expected_schema.json", "second", "ignored"], f"{scratch}/in", f"{scratch}/config", f"{scratch}/out")
    assert again.count() == out.count()
    assert json.loads(users.schema.json())["type"] == "struct"


def test_recommended_partitions_follow_shuffle_size():
    from tablegate.session import recommended_settings

    assert recommended_settings(8)["spark.sql.shuffle.partitions"] == "24"
    big = recommended_settings(4000, shuffle_bytes=100 * (1 << 40))
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) // (128 << 20)
