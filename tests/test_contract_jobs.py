"""Contract and manifest jobs against plain-Python readings of their rules."""

import json

import pytest
from pyspark.sql import types as T

from tablegate.plans import curate, landing


def _fields(doc):
    """(name, canonical type) pairs of a schema document, or None when
    Spark's schema reader refuses it."""
    try:
        value = json.loads(doc)
        if value.get("type") != "struct":
            return None
        T.StructType.fromJson(value)
    except Exception:
        return None
    return [(f["name"], json.dumps(f["type"], sort_keys=True)) for f in value["fields"]]


def _violations(actual, expected):
    got = {}
    for n, t in actual:
        got.setdefault(n, t)
    want = {n for n, _ in expected}
    out = []
    for n, t in expected:
        if n not in got:
            out.append(("missing", n))
        elif got[n] != t:
            out.append(("type", n))
    out += [("extra", n) for n, _ in actual if n not in want]
    if len(actual) != len(expected):
        out.append(("count", None))
    return out


@pytest.fixture(scope="module")
def registry(spark, sf):
    return [r.asDict() for r in spark.read.parquet(f"{sf}/schema_contracts.parquet").collect()]


@pytest.fixture(scope="module")
def manifest(spark, sf):
    return [r.asDict() for r in spark.read.parquet(f"{sf}/landing_files.parquet").collect()]


@pytest.fixture(scope="module")
def v1_fields(registry):
    rows = sorted((r for r in registry if r["dataset"] == "userdata" and r["version"] == 1), key=lambda r: r["published_ts"])
    return _fields(rows[0]["schema_json"])


def test_route_landing_files(spark, sf, manifest, v1_fields):
    got = {r["file_id"]: (r["action"], r["n_violations"]) for r in landing.route_landing_files(spark, sf).collect()}
    first = {}
    for r in sorted(manifest, key=lambda r: (r["arrived_ts"], r["file_id"])):
        first.setdefault(r["path"], r["file_id"])
    want = {}
    for r in manifest:
        if first[r["path"]] != r["file_id"]:
            want[r["file_id"]] = ("redelivered", None)
        elif r["file_format"] not in ("parquet", "csv", "json"):
            want[r["file_id"]] = ("unsupported", None)
        elif r["file_format"] != "parquet":
            want[r["file_id"]] = ("curate", None)
        else:
            f = _fields(r["schema_json"]) if r["schema_json"] is not None else None
            v = None if f is None else _violations(f, v1_fields)
            want[r["file_id"]] = ("curate" if v == [] else "quarantine", None if v is None else len(v))
    assert got == want


def test_rejected_batch_lists_every_violation(spark, sf):
    got = {tuple(r) for r in curate.curate_rejects_drifted_batch(spark, sf).collect()}
    assert got == {
        ("type", "id", "int", "bigint"),
        ("type", "birthdate", "string", "date"),
        ("type", "salary", "double", "string"),
        ("missing", "cc", "string", None),
        ("extra", "cc_number", None, "string"),
        ("extra", "phone", None, "string"),
        ("count", None, None, None),
    }


def test_listed_violations_add_up_to_routing_counts(spark, sf):
    from collections import Counter

    listed = Counter(r["file_id"] for r in landing.landing_file_violations(spark, sf).collect())
    routed = {
        r["file_id"]: r["n_violations"]
        for r in landing.route_landing_files(spark, sf).collect()
        if r["action"] == "quarantine" and r["n_violations"] is not None
    }
    assert dict(listed) == routed
