"""Tables that gain columns, and tables from which deliveries are withdrawn; all rows are made up."""

import pytest
from pyspark.sql import types as T

from compare import assert_same, duck_connection
from tablegate.operators import deliveries
from tablegate.operators.contracts import ContractViolation
from tablegate.operators.extension import extended, widened
from tablegate.plans import maintenance
from tablegate.sources import replace

SHAPE = "id int, name string, value double"
NAN = float("nan")
EARLY = [(1, "a", 1.0), (1, "a", 1.0), (2, None, NAN), (None, "", None)]
MIDDLE = [(2, None, NAN), (3, "only", -0.0), (3, "only", 0.0), (4, "late", 2.0), (5, "only", None)]
LATE = [(4, "late", 2.0), (6, "f", 3.0)]
PARTS = {"2024-01": EARLY, "2024-02": MIDDLE, "2024-03": LATE}


def plain(frame):
    rows = [tuple("nan" if value != value else value for value in row) for row in frame.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def load(spark, table, names):
    for name in names:
        deliveries.deliver(spark.createDataFrame(PARTS[name], SHAPE).repartition(2), table, name)
    return plain(deliveries.read_delivered(spark, table))


ALL = {(1, "a", 1.0), (2, None, "nan"), (None, "", None), (3, "only", 0.0), (4, "late", 2.0), (5, "only", None), (6, "f", 3.0)}
LEFT = {row for row in ALL if row[1] != "only"}


@pytest.mark.parametrize("order", [["2024-01", "2024-02", "2024-03"], ["2024-02", "2024-03", "2024-01"]])
def test_withdrawal_keeps_what_others_brought(spark, scratch, order):
    assert load(spark, scratch, order) == ALL
    assert deliveries.withdraw(spark, scratch, "2024-02") == 2
    assert plain(deliveries.read_delivered(spark, scratch)) == LEFT
    assert deliveries.withdraw(spark, scratch, "2024-02") == 0
    assert deliveries.withdraw(spark, scratch, "never-came") == 0
    assert plain(deliveries.read_delivered(spark, scratch)) == LEFT
    assert load(spark, scratch, ["2024-02", "2024-02"]) == ALL


@pytest.mark.parametrize("place,step,left", [(replace, "rename_over", ALL), (deliveries, "rename_path", LEFT)])
def test_stopped_withdrawal_is_completed(spark, scratch, monkeypatch, place, step, left):
    load(spark, scratch, ["2024-02", "2024-01", "2024-03"])

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(place, step, stop)
    with pytest.raises(KeyboardInterrupt):
        deliveries.withdraw(spark, scratch, "2024-02")
    assert plain(deliveries.read_delivered(spark, scratch)) == left
    monkeypatch.undo()
    deliveries.withdraw(spark, scratch, "2024-02")
    assert plain(deliveries.read_delivered(spark, scratch)) == LEFT
    # The digests are set aside, so the delivery no longer holds on to any row.
    deliveries.withdraw(spark, scratch, "2024-01")
    assert plain(deliveries.read_delivered(spark, scratch)) == {(4, "late", 2.0), (6, "f", 3.0)}


def test_delivery_names(spark, scratch):
    load(spark, scratch, ["2024-01"])
    with pytest.raises(ValueError, match="other rows"):
        deliveries.deliver(spark.createDataFrame(LATE, SHAPE), scratch, "2024-01")
    for name in ("", "../up", ".hidden", "a/b", "x*"):
        with pytest.raises(ValueError, match="cannot name"):
            deliveries.withdraw(spark, scratch, name)
    # A delivery without rows is one too.
    deliveries.deliver(spark.createDataFrame([], SHAPE), scratch, "empty")
    assert deliveries.withdraw(spark, scratch, "empty") == 0
    assert deliveries.withdraw(spark, scratch, "2024-01") == 3
    assert plain(deliveries.read_delivered(spark, scratch)) == set()


def test_added_columns(spark):
    schema = extended(T.StructType().add("id", T.IntegerType()), T.StructField("phone", T.StringType(), False))
    assert schema["phone"].nullable
    assert widened(spark.createDataFrame([(1,)], "id int"), schema).collect() == [(1, None)]
    with pytest.raises(ValueError, match="no column other"):
        widened(spark.createDataFrame([(1, 2)], "id int, other int"), schema)
    with pytest.raises(ValueError, match="already"):
        extended(schema, T.StructField("Phone", T.StringType()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_new_column_is_taken_in(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    table = maintenance.extend_curated_schema(spark, folder)
    assert_same(table, duck_connection(folder), maintenance.EXTENDED_ROWS_SQL)
    assert [f.name for f in table.schema if f.metadata] == ["cc_mod"]


def test_later_batches_in_either_shape(spark, sf):
    table = maintenance.extend_curated_schema(spark, sf)
    target, before = table.inputFiles()[0].rsplit("/", 1)[0], table.count()
    contract = maintenance.contract_v1(spark, sf)
    wide = extended(contract, T.StructField("phone", T.StringType()))
    old = spark.createDataFrame([(None, -5, *[None] * 11)], contract)
    new = spark.createDataFrame([(None, -5, *[None] * 11, phone) for phone in (None, "", "1")], wide)
    add = lambda batch, shape: maintenance.append_batch(batch, shape, target, table.schema)
    assert [add(old, contract), add(old, contract), add(new, wide), add(new, wide)] == [1, 0, 2, 0]
    with pytest.raises(ContractViolation):
        add(new, contract)
    after = spark.read.schema(table.schema).parquet(target)
    assert after.count() == before + 3
    assert {row.phone for row in after.where("id = -5").collect()} == {None, "", "1"}
