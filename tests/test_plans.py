"""Physical plans: pushdown, pruning and the shape of the curation job."""

from tablegate.plans import basics
from tablegate.plans.curate import contract_v1, curate_frame


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_id_filter_reaches_the_scan(spark, sf):
    plan = _plan(basics.filter_ids_up_to(spark, sf))
    assert "PushedFilters: [IsNotNull(id), LessThanOrEqual(id,50000)]" in plan


def test_curation_plan_has_one_exchange_and_no_python(spark, sf):
    users = spark.read.parquet(f"{sf}/user_records.parquet")
    plan = _plan(curate_frame(users, contract_v1(spark, sf)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("HashAggregate") == 2


def test_report_reads_only_its_columns(spark, sf):
    from tablegate.plans import reports

    plan = _plan(reports.ip_shared_by_many_ids(spark, sf))
    assert "ReadSchema: struct<id:int,ip_address:string>" in plan
