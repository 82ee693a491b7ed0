"""Hot keys: one id and one email carry a third of the rows.

The rows are made up for the test.  Results must equal plain-Python
computations, whatever the skew.
"""

import datetime as dt
import random
from collections import defaultdict

import pytest

from tablegate.operators.dedup import latest_per_key
from tablegate.plans.analytics import link_identities
from tablegate.plans.reports import field_changes

COLS = ["registration_dttm", "id", "first_name", "last_name", "email", "gender", "ip_address", "cc", "country", "birthdate", "salary", "title", "comments"]
SCHEMA = (
    "registration_dttm timestamp, id int, first_name string, last_name string, email string, gender string, "
    "ip_address string, cc string, country string, birthdate string, salary double, title string, comments string"
)


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(11)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(6000):
        hot = i % 3 == 0
        uid = 1 if hot else rnd.randint(2, 800)
        ts = start + dt.timedelta(minutes=i * 37) if hot else start + dt.timedelta(hours=rnd.randint(0, 9000))
        email = "shared@example.test" if hot else (f"u{uid}@example.test" if rnd.random() < 0.9 else None)
        rows.append((
            ts if rnd.random() > 0.01 else None,
            uid if rnd.random() > 0.01 else None,
            rnd.choice(["Ann", "ann", "Ann ", "", None]),
            "L",
            email,
            rnd.choice(["Female", "Male"]),
            "10.0.0.1",
            rnd.choice(["4111111111111111", None, ""]),
            rnd.choice(["Indonesia", "Peru"]),
            "1/2/1990",
            rnd.choice([1.0, 0.0, -0.0, float("nan"), None]),
            "T",
            None,
        ))
    rows += rows[:500]
    return spark.createDataFrame(rows, SCHEMA), rows


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and a != a and b != b:
        return True
    return a == b


def test_field_changes_with_a_hot_id(spark, skewed):
    df, rows = skewed
    got = {(r["id"], r["to_ts"]): (r["from_ts"], list(r["changed_columns"])) for r in field_changes(df).collect()}
    distinct = {tuple("NaN" if isinstance(v, float) and v != v else (0.0 if v == 0.0 and isinstance(v, float) else v) for v in r): r for r in rows}
    per_id = defaultdict(list)
    for r in distinct.values():
        if r[0] is not None and r[1] is not None:
            per_id[r[1]].append(r)
    want = {}
    for uid, rs in per_id.items():
        rs.sort(key=lambda r: r[0])
        if len({r[0] for r in rs}) != len(rs):
            continue
        for prev, cur in zip(rs, rs[1:]):
            changed = [c for j, c in enumerate(COLS) if c not in ("registration_dttm", "id") and not _same(prev[j], cur[j])]
            want[(uid, cur[0])] = (prev[0], changed)
    assert 1 in {k[0] for k in want}
    assert got == want


def test_latest_row_with_a_hot_id(spark, skewed):
    df, rows = skewed
    got = {r["id"]: r["registration_dttm"] for r in latest_per_key(df, "id", "registration_dttm").collect()}
    want = {}
    for r in rows:
        if r[1] is None:
            continue
        cur = want.get(r[1], "absent")
        if cur == "absent" or (r[0] is not None and (cur is None or r[0] > cur)):
            want[r[1]] = r[0]
    assert got == want


def test_identities_with_a_hot_email(spark, skewed):
    df, rows = skewed
    got = {r["id"]: (r["identity"], r["group_size"]) for r in link_identities(df).collect()}
    shared = {r[1] for r in rows if r[1] is not None and r[4] == "shared@example.test"}
    assert shared == {1}
    cards = {r[1] for r in rows if r[1] is not None and r[7] == "4111111111111111"}
    linked = sorted(cards | shared)
    for uid in linked:
        assert got[uid] == (linked[0], len(linked))
