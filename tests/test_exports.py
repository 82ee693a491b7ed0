"""Export-line typing against a plain-Python reading of the same rules."""

import datetime as dt
import json
import math
import re

import pytest

from tablegate.functions.exports import USER_COLUMNS, parse_export_lines
from tablegate.operators import proposal
from tablegate.plans import exports

TEXT = [c for c in USER_COLUMNS if c not in ("registration_dttm", "id", "salary")]
TS = re.compile(r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}Z| \d{2}:\d{2}:\d{2})$")


def _ts(text):
    if not TS.match(text):
        return "bad"
    try:
        return dt.datetime.strptime(text[:10] + " " + text[11:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return "bad"


def _split_csv(line):
    fields, cur, quoted, i = [], "", False, 0
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == '"' and line[i + 1 : i + 2] == '"':
                cur += '"'
                i += 1
            elif ch == '"':
                quoted = False
            else:
                cur += ch
        elif ch == '"' and cur == "":
            quoted = True
        elif ch == ",":
            fields.append(cur)
            cur = ""
        else:
            cur += ch
        i += 1
    fields.append(cur)
    return [f if f != "" else None for f in fields]


def _number(text):
    try:
        return float(text)
    except ValueError:
        return None


def plain_csv(line):
    line = line[:-1] if line.endswith("\r") else line
    if line.strip(" \t\r\n\x0b\x0c\x00") == "" or all(ord(c) <= 32 for c in line):
        return ("blank", None, None)
    fields = _split_csv(line)
    names = [(f or "").lstrip("﻿").lower() for f in fields]
    if names == USER_COLUMNS:
        return ("header", None, None)
    if len(fields) != 13:
        return ("quarantine", "field_count", None)
    row = dict(zip(USER_COLUMNS, fields))
    out = {c: row[c] for c in TEXT}
    if row["id"] is not None:
        if not re.match(r"^[+-]?\d+$", row["id"]) or not -(2**31) <= int(row["id"]) < 2**31:
            return ("quarantine", "bad_value", None)
    out["id"] = int(row["id"]) if row["id"] is not None else None
    out["salary"] = None
    if row["salary"] is not None:
        out["salary"] = _number(row["salary"].strip())
        if out["salary"] is None:
            return ("quarantine", "bad_value", None)
    out["registration_dttm"] = None
    if row["registration_dttm"] is not None:
        out["registration_dttm"] = _ts(row["registration_dttm"])
        if out["registration_dttm"] == "bad":
            return ("quarantine", "bad_value", None)
    return ("row", None, out)


def plain_json(line):
    if line.strip() == "":
        return ("blank", None, None)
    try:
        obj = json.loads(line)
    except ValueError:
        return ("quarantine", "not_json", None)
    if not isinstance(obj, dict):
        return ("quarantine", "not_json", None)
    out = {}
    for c in TEXT:
        v = obj.get(c)
        if v is not None and not isinstance(v, str):
            return ("quarantine", "bad_value", None)
        out[c] = v
    v = obj.get("id")
    if v is not None and (isinstance(v, bool) or not isinstance(v, int) or not -(2**31) <= v < 2**31):
        return ("quarantine", "bad_value", None)
    out["id"] = v
    v = obj.get("salary")
    if isinstance(v, str):
        v = float(v) if re.match(r"^[+-]?(\d+(\.\d*)?|\.\d+)$", v) else "bad"
    elif v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
        v = "bad"
    if v == "bad":
        return ("quarantine", "bad_value", None)
    out["salary"] = None if v is None else float(v)
    v = obj.get("registration_dttm")
    if v is not None:
        v = _ts(v) if isinstance(v, str) else "bad"
        if v == "bad":
            return ("quarantine", "bad_value", None)
    out["registration_dttm"] = v
    return ("row", None, out)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lines_match_plain_reading(spark, data_root, scale):
    lines = spark.read.parquet(f"{data_root}/{scale}/raw_lines.parquet")
    parsed = parse_export_lines(lines).collect()
    assert len(parsed) == lines.count()
    for r in parsed:
        ref = plain_csv(r["line"]) if r["file_format"] == "csv" else plain_json(r["line"])
        assert (r["status"], r["reason"]) == ref[:2], (r["line"][:200], r["status"], r["reason"], ref[:2])
        if ref[2] is not None:
            for c in USER_COLUMNS:
                assert _same(r[c], ref[2][c]), (c, r[c], ref[2][c], r["line"][:200])


def test_csv_field_rules(spark):
    # Made-up export lines for the test: quoting, doubled quotes, header with
    # a byte-order mark, a semicolon line, carriage return and a bad id.
    header = "﻿REGISTRATION_DTTM," + ",".join(USER_COLUMNS[1:])
    rows = [
        (1, "f.csv", "csv", 1, header),
        (2, "f.csv", "csv", 2, '2025-01-02 03:04:05,7,"a, ""b""",x,,,,,,,1.5,," lead "\r'),
        (3, "f.csv", "csv", 3, "2025-01-02T03:04:05Z;7;a"),
        (4, "f.csv", "csv", 4, "2025-01-02T03:04:05Z,12x,,,,,,,,,,,"),
        (5, "f.csv", "csv", 5, "   "),
        (6, "f.csv", "csv", 6, "2025-02-30 03:04:05,1,,,,,,,,,,,"),
    ]
    df = spark.createDataFrame(rows, "line_id long, file_name string, file_format string, line_no int, line string")
    out = {r["line_id"]: r for r in parse_export_lines(df).collect()}
    assert out[1]["status"] == "header"
    assert out[2]["status"] == "row"
    assert out[2]["first_name"] == 'a, "b"' and out[2]["comments"] == " lead " and out[2]["email"] is None
    assert out[2]["salary"] == 1.5 and out[2]["id"] == 7
    assert out[2]["registration_dttm"] == dt.datetime(2025, 1, 2, 3, 4, 5)
    assert (out[3]["status"], out[3]["reason"]) == ("quarantine", "field_count")
    assert (out[4]["status"], out[4]["reason"]) == ("quarantine", "bad_value")
    assert out[5]["status"] == "blank"
    assert (out[6]["status"], out[6]["reason"]) == ("quarantine", "bad_value")


def test_json_value_rules(spark):
    # Made-up JSON export lines for the test.
    rows = [
        (1, '{"id": 5, "salary": NaN, "email": "a@b.c"}'),
        (2, '{"id": "5"}'),
        (3, '{"salary": "1,234.5"}'),
        (4, '{"salary": "1234.5", "registration_dttm": "2025-01-02T03:04:05Z"}'),
        (5, "[1, 2]"),
        (6, '{"email": 5}'),
        (7, '{"comments": "says \\"salary\\": NaN, ok", "salary": 3}'),
        (8, " \r"),
        (9, '{"id": 3000000000}'),
    ]
    df = spark.createDataFrame(
        [(i, "f.json", "json", i, line) for i, line in rows],
        "line_id long, file_name string, file_format string, line_no int, line string",
    )
    out = {r["line_id"]: r for r in parse_export_lines(df).collect()}
    assert out[1]["status"] == "row" and math.isnan(out[1]["salary"]) and out[1]["id"] == 5
    assert out[2]["reason"] == "bad_value"
    assert out[3]["reason"] == "bad_value"
    assert out[4]["status"] == "row" and out[4]["salary"] == 1234.5
    assert out[5]["reason"] == "not_json"
    assert out[6]["reason"] == "bad_value"
    assert out[7]["status"] == "row" and out[7]["salary"] == 3.0 and out[7]["comments"] == 'says "salary": NaN, ok'
    assert out[8]["status"] == "blank"
    assert out[9]["reason"] == "bad_value"


def test_file_quality_adds_up(spark, sf):
    q = exports.export_file_quality(spark, sf).collect()
    assert q
    for r in q:
        assert r["lines"] == r["blank_lines"] + r["header_lines"] + r["accepted"] + r["quarantined"]
        if r["file_format"] == "json":
            assert r["header_lines"] == 0


def test_curated_exports_are_tagged_and_distinct(spark, sf):
    out = exports.curate_csv_exports(spark, sf)
    assert out.schema["cc_mod"].metadata == {"tag": "this column has been modified"}
    assert out.count() == out.distinct().count()
    js = exports.curate_json_exports(spark, sf)
    assert js.columns == out.columns


def test_odd_lines_do_not_stop_the_job(spark):
    # Invented lines: far too many fields, a quoted field full of commas, and texts that look like the NaN mark.
    many, quoted = "," * 25_000, "2025-01-02 03:04:05,7," + "a," * 10 + '"' + "b," * 25_000 + '"'
    lines = [("csv", many), ("csv", quoted), ("csv", "x" + quoted.replace('"', "")), ("json", '{"salary":"\\u0000abc"}'), ("json", '{"salary":"\\u0000NaN"}'), ("json", '{"salary": NaN}')]
    rows = spark.createDataFrame([(n, "f", fmt, n, line) for n, (fmt, line) in enumerate(lines)], "line_id long, file_name string, file_format string, line_no int, line string")
    found = {r.line_id: (r.status, r.reason) for r in parse_export_lines(rows).collect()}
    # The quoted line has "a" for a salary.
    assert found == {
        0: ("quarantine", "field_count"), 1: ("quarantine", "bad_value"), 2: ("quarantine", "field_count"),
        3: ("quarantine", "bad_value"), 4: ("quarantine", "bad_value"), 5: ("row", None),
    }


def test_plain_faults_are_mended(spark, scratch):
    # Made up for the test: broken export lines.
    fields = lambda at="2024-05-06 07:08:09", key="7", pay="1.5", name="A": [at, key, name, *["x"] * 7, pay, "t", "c"]
    csv = [
        ",".join(fields()),
        ";".join(fields(name='"a;b"')),
        ",".join(fields(key="n/a", pay="n/a", name="n/a")),
        ";".join(fields(at="31/01/2024 23:59", pay="n/a")) + "\r",
        ",".join(fields(at="31/02/2024 23:59")),
        ",".join(fields(key="123x")),
        ",".join(fields()[:9]),
        ";".join([*fields(), "more"]),
        ",".join(fields(key="N/A")),
        ";".join(USER_COLUMNS),
    ]
    js = [{"id": "n/a", "salary": "n/a", "registration_dttm": "01/02/2024 03:04", "title": "n/a"}, {"id": "7"}, {"id": 7, "registration_dttm": "n/a"}]
    rows = [(n, "f", n, "csv", line) for n, line in enumerate(csv)] + [(100 + n, "g", n, "json", json.dumps(line)) for n, line in enumerate(js)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, file_format string, line string")
    parsed = exports.materialized_parse(parse_export_lines(lines))
    contract = parsed.select(*USER_COLUMNS).schema
    exports.write_table(exports.curate_frame(exports.accepted_rows(parsed), contract), f"{scratch}/curated")
    recover = lambda left: exports.recover_lines(lines, exports.quarantined(parsed), contract, f"{scratch}/curated", f"{scratch}/{left}")
    found = {r.line_id: r for r in recover("left").collect()}
    assert sorted(found) == [1, 2, 3, 100, 102]
    assert (found[1].first_name, found[2].first_name, found[2].id, found[2].salary) == ("a;b", "n/a", None, None)
    assert found[3].registration_dttm == dt.datetime(2024, 1, 31, 23, 59) and found[3].comments == "c"
    assert (found[100].registration_dttm, found[100].title, found[102].id) == (dt.datetime(2024, 2, 1, 3, 4), "n/a", 7)
    left = {r.line_id: r.reason for r in spark.read.parquet(f"{scratch}/left").collect()}
    assert left == {4: "bad_value", 5: "bad_value", 6: "field_count", 7: "field_count", 8: "bad_value", 9: "field_count", 101: "bad_value"}
    assert spark.read.parquet(f"{scratch}/curated").count() == 6
    recover("again")
    assert spark.read.parquet(f"{scratch}/curated").count() == 6


def test_contract_is_proposed_from_values(spark):
    columns = {
        "n": ["1"] * 19 + ["x"], "big": ["3000000000", "-5"] * 10, "share": ["1e3", "nan", "-0.5", "7"] * 5, "day": ["2024-02-29"] * 20,
        "at": ["2024-02-29 01:02:03", "2024-02-29T01:02:03Z"] * 10, "code": ["007"] * 20, "mixed": ["1"] * 18 + ["x", "y"], "empty": [""] * 20, "few": ["5"] + [""] * 19,
    }
    header = ",".join(columns)
    lines = [(1, "\ufeff" + header.upper()), (1, header + "\r"), (1, "other,header"), (2, " "), (3, "cut,short")]
    lines += [(n + 2, ",".join(values)) for n, values in enumerate(zip(*columns.values(), strict=True))]
    found = proposal.propose_columns(spark.createDataFrame(lines, "line_no int, line string"))
    assert [tuple(r) for r in found.orderBy("position").collect()] == [
        (1, "n", "integer", 20, 1), (2, "big", "long", 20, 0), (3, "share", "double", 20, 0), (4, "day", "date", 20, 0), (5, "at", "timestamp", 20, 0),
        (6, "code", "string", 20, 0), (7, "mixed", "string", 20, 0), (8, "empty", "string", 0, 0), (9, "few", "integer", 1, 0),
    ]
    assert proposal.proposed_schema(found).names == list(columns)
    assert proposal.propose_columns(spark.createDataFrame([], "line_no int, line string")).count() == 0
