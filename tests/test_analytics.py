"""Estimates against exact answers, sampling laws, identity links against a
plain union-find, and model quality on held-out rows."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablegate.functions.text import normalized_card, normalized_email
from tablegate.operators.identity import connected_components, value_links
from tablegate.plans import analytics


@pytest.fixture(scope="module")
def users(spark, sf):
    return spark.read.parquet(f"{sf}/user_records.parquet")


def test_distinct_emails_within_five_percent(spark, sf, users):
    est = {r["country"]: r["est_distinct_emails"] for r in analytics.approx_distinct_emails_by_country(spark, sf).collect()}
    exact = {
        r["country"]: r["n"]
        for r in users.select("country", normalized_email(F.col("email")).alias("e"))
        .where(F.col("e").isNotNull())
        .groupBy("country").agg(F.count_distinct("e").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n + 1e-9, (k, est[k], n)


def test_distinct_rows_within_two_percent(spark, sf, users):
    r = analytics.approx_distinct_rows(spark, sf).first()
    exact = users.distinct().count()
    assert r["rows"] == users.count()
    assert abs(r["est_distinct_rows"] - exact) <= 0.02 * exact


def test_quantiles_within_rank_error(spark, sf, users):
    got = {r["country"]: r for r in analytics.approx_salary_quantiles_by_country(spark, sf).collect()}
    values = defaultdict(list)
    for r in users.where(F.col("salary").isNotNull() & ~F.isnan("salary")).select("country", "salary").collect():
        values[r["country"]].append(r["salary"])
    assert got.keys() == values.keys()
    for country, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[country]["n"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[country][name]
            lo = xs[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = xs[min(n - 1, max(0, math.ceil((q + 0.01) * n) - 1))]
            assert lo <= v <= hi, (country, q, v, lo, hi)


def test_frequent_countries(spark, sf, users):
    n = users.count()
    exact = {r["country"]: r["c"] / n for r in users.groupBy("country").agg(F.count("*").alias("c")).collect()}
    got = {r["country"]: r["est_share"] for r in analytics.frequent_countries_approx(spark, sf).collect()}
    for c, share in exact.items():
        if c is not None and share >= 0.05:
            assert c in got
    for c, est in got.items():
        assert exact[c] >= 0.04 and abs(est - exact[c]) <= 0.01


def test_sample_is_repeatable_distinct_and_balanced(spark, sf, users):
    a = analytics.sample_users_stratified(spark, sf)
    b = analytics.sample_users_stratified(spark, sf)
    rows_a = Counter(map(tuple, a.collect()))
    assert rows_a == Counter(map(tuple, b.collect()))
    assert max(rows_a.values()) == 1
    assert a.subtract(users).count() == 0
    strata = Counter(r["country"] for r in users.distinct().select("country").collect())
    picked = Counter(r["country"] for r in a.select("country").collect())
    f = analytics.SAMPLE_FRACTION
    for c, n in strata.items():
        assert abs(picked.get(c, 0) - f * n) <= 3 * math.sqrt(f * n * (1 - f)) + 1, c


def test_sample_keeps_copies_together(spark):
    # Made-up rows for the test: one row repeated many times, NaN and -0.0.
    df = spark.createDataFrame([(i % 7, float("nan") if i % 2 else -0.0) for i in range(5000)], "k int, x double")
    s = analytics.sample_distinct_rows(df, "k", 0.5, 1)
    assert s.count() == s.distinct().count() == 7


def test_every_stratum_keeps_its_share_for_any_seed(spark):
    # Made-up strata of very different sizes, null among them.
    df = spark.range(3000).selectExpr("id", "case when id < 2000 then 'a' when id < 2990 then null else cast(id as string) end as country")
    small = 0
    for seed in range(20):
        picked = Counter(r["country"] for r in analytics.sample_distinct_rows(df, "country", 0.1, seed).collect())
        assert picked.pop("a") == 200 and picked.pop(None) == 99
        assert all(n == 1 for n in picked.values())
        small += len(picked)
    assert 5 <= small <= 40  # 20 draws of 10 rows at one in ten


def _union_find_identities(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for i, e, c in rows:
        parent.setdefault(i, i)
        for k in (("e", e), ("c", c)):
            if k[1] is None:
                continue
            if k in owner:
                a, b = find(i), find(owner[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = i
    return {i: find(i) for i in parent}


def test_identities_match_union_find(spark, sf, users):
    got = {r["id"]: (r["identity"], r["group_size"]) for r in analytics.link_user_identities(spark, sf).collect()}
    rows = users.where(F.col("id").isNotNull()).select(
        "id", normalized_email(F.col("email")).alias("e"), normalized_card(F.col("cc")).alias("c")
    ).collect()
    want = _union_find_identities([(r["id"], r["e"], r["c"]) for r in rows])
    sizes = Counter(want.values())
    assert got.keys() == want.keys()
    for i, root in want.items():
        assert got[i] == (root, sizes[root]), i


def test_identity_chain_links_transitively(spark):
    # Made-up chain for the test: 1-2 share an email, 2-3 a card, 4 alone.
    df = spark.createDataFrame(
        [(1, " A@x.org", None), (2, "a@x.org ", "4111 1111-1111 1111"), (3, None, "4111111111111111"), (4, "", "12"), (None, "a@x.org", None)],
        "id int, email string, cc string",
    )
    got = {r["id"]: (r["identity"], r["group_size"]) for r in analytics.link_identities(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_group_size_distribution_adds_up(spark, sf):
    links = analytics.link_user_identities(spark, sf)
    sizes = analytics.identity_group_sizes(spark, sf).collect()
    assert sum(r["ids"] for r in sizes) == links.count()
    assert sum(r["identities"] for r in sizes) == links.select("identity").distinct().count()
    assert all(r["ids"] == r["identities"] * r["group_size"] for r in sizes)


def test_group_sizes_are_counted_once(spark, sf):
    plan = analytics.identity_group_sizes(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [group_size" in plan and "Aggregate [identity" not in plan


def test_long_chain_links_in_few_rounds(spark):
    # Made-up chain for the test: id i shares an email with id i + 1.
    n = 64
    rows = [(i, f"e{i}@x.test", None) for i in range(n)] + [(i + 1, f"e{i}@x.test", None) for i in range(n)]
    df = spark.createDataFrame(rows, "id int, email string, cc string")
    got = {r["id"]: (r["identity"], r["group_size"]) for r in analytics.link_identities(df).collect()}
    assert got == {i: (0, n + 1) for i in range(n + 1)}


def test_only_shared_values_make_links(spark):
    # Made-up edges for the test: x is used by 3, 1 and 2, y by 3 alone.
    edges = spark.createDataFrame([(3, "x"), (1, "x"), (2, "x"), (3, "y"), (3, None)], "id int, key string")
    assert sorted(tuple(r) for r in value_links(edges).collect()) == [(2, 1), (3, 1)]
    assert {tuple(r) for r in connected_components(edges).collect()} == {(1, 1), (2, 1), (3, 1)}


def test_size_estimates_stay_small_over_rounds(spark):
    # Made-up chain for the test: nodes i and i + 1 share value i.
    edges = spark.createDataFrame([(i + side, i) for i in range(200) for side in (0, 1)], "id int, key int")
    found = connected_components(edges)
    assert found.where("component = 0").count() == 201
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 300
