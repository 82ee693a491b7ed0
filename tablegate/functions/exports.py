"""Typing of text export lines (CSV and JSON Lines) into contract rows.

Each physical line is judged on its own, so a table of lines is parsed with
plain column expressions in parallel, whatever the size of a file:

* ``status`` is 'blank', 'header', 'row' or 'quarantine';
* ``reason`` (for quarantine) is 'field_count', 'not_json' or 'bad_value';
* the 13 contract columns hold the typed values of accepted rows.

CSV: a trailing carriage return is dropped; fields split on commas outside
double quotes; quotes are removed and doubled quotes undone; an empty field is
null; a header (the 13 contract names, any case, optional byte-order mark) is
recognised by content.  JSON: a line must be one object; keys are the contract
names (case-sensitive); id must be an integer, salary a number, a bare NaN or
a string holding a decimal number, registration_dttm a time string, and the
other columns strings.

With ``mend``, three faults whose meaning is plain are read as meant: semicolons between
the fields of a CSV line, 'n/a' for a missing id, salary or time, and times as 'DD/MM/YYYY HH:MM'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.functions.text import decimal_number
from tablegate.functions.time import parse_day_first, parse_utc_timestamp

# Column names and order of the userdata v1 landing contract.
USER_COLUMNS = [
    "registration_dttm", "id", "first_name", "last_name", "email", "gender", "ip_address",
    "cc", "country", "birthdate", "salary", "title", "comments",
]
TEXT_COLUMNS = [c for c in USER_COLUMNS if c not in ("registration_dttm", "id", "salary")]

_BLANK = r"^[\x00-\x20]*$"
_INTEGER = r"^[+-]?\d+$"
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
_NAN_MARK = "\u0000NaN"
_BARE_NAN = r'(?<!\\)("salary"\s*:\s*)(NaN)(?=\s*[,}])'
# Spark's CSV parser fails on a line with more columns than this.
_PARSER_COLUMNS = 20_000
_QUOTED_FIELD = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"(?![^,])'
_MISSING = "n/a"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def csv_fields(line: Column, width: int = len(USER_COLUMNS), separator: str = ",") -> Column:
    """The ``width`` unquoted fields of one CSV line (null for empty fields); null if it has fewer or more."""
    schema = ", ".join(f"c{n} string" for n in range(width)) + ", broken string"
    # The parser takes a new buffer for each line; by default that is two megabytes.
    options = {"escape": '"', "columnNameOfCorruptRecord": "broken", "inputBufferSize": "4096", "sep": separator}
    line = _strip_cr(line)
    commas = lambda text: F.length(text) - F.length(F.replace(text, F.lit(separator), F.lit("")))
    outside = commas(F.when(commas(line) > _PARSER_COLUMNS, F.regexp_replace(line, _QUOTED_FIELD.replace(",", separator), "")))
    too_many = F.coalesce(outside >= width, F.lit(False))
    row = F.from_csv(F.when(~too_many, line), schema, options)
    fields = F.array(*(F.nullif(row[f"c{n}"], F.lit("")) for n in range(width)))
    return F.when(~too_many & row["broken"].isNull(), fields)


def _as_int(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("long")).cast("long")


def _int_ok(value: Column) -> Column:
    return value.between(INT_MIN, INT_MAX)


def _instant(text: Column, mend: bool) -> Column:
    return F.coalesce(parse_utc_timestamp(text), parse_day_first(text)) if mend else parse_utc_timestamp(text)


def parse_csv_lines(lines: DataFrame, line_col: str = "line", mend: bool = False) -> DataFrame:
    """Add status, reason and the 13 typed contract columns for CSV lines."""
    f = F.col("_fields")
    at = {c: F.nullif(f[i], F.lit(_MISSING)) if mend and c not in TEXT_COLUMNS else f[i] for i, c in enumerate(USER_COLUMNS)}
    header = F.transform(f, lambda x: F.lower(F.regexp_replace(F.coalesce(x, F.lit("")), "^﻿", "")))
    is_header = header == F.array(*[F.lit(c) for c in USER_COLUMNS])
    id_long = _as_int(at["id"])
    id_bad = at["id"].isNotNull() & ~F.coalesce(_int_ok(id_long), F.lit(False))
    salary = decimal_number(at["salary"])
    salary_bad = at["salary"].isNotNull() & salary.isNull()
    ts = _instant(at["registration_dttm"], mend)
    ts_bad = at["registration_dttm"].isNotNull() & ts.isNull()
    blank = F.col(line_col).rlike(_BLANK)
    status = (
        F.when(blank, "blank")
        .when(is_header, "header")
        .when(f.isNull() | id_bad | salary_bad | ts_bad, "quarantine")
        .otherwise("row")
    )
    reason = F.when(f.isNull(), "field_count").otherwise("bad_value")
    typed = {
        "registration_dttm": ts,
        "id": id_long.cast("int"),
        "salary": salary,
        **{c: at[c] for c in TEXT_COLUMNS},
    }
    fields = csv_fields(F.col(line_col))
    if mend:
        fields = F.coalesce(fields, csv_fields(F.col(line_col), separator=";"))
    parsed = lines.withColumn("_fields", fields).withColumn("status", status)
    ok = F.col("status") == "row"
    return parsed.select(
        *lines.columns,
        "status",
        F.when(F.col("status") == "quarantine", reason).alias("reason"),
        *[F.when(ok, typed[c]).alias(c) for c in USER_COLUMNS],
    )


def _variant_type(v: Column, key: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))


def parse_json_lines(lines: DataFrame, line_col: str = "line", mend: bool = False) -> DataFrame:
    """Add status, reason and the 13 typed contract columns for JSON lines.

    Lines are parsed into VARIANT values; a bare NaN salary, which strict JSON
    lacks, is first turned into a marked string.  The parser ignores what follows a
    value, so a line must parse both as the only element of a list and as a field.
    """
    line = F.col(line_col)
    marked = F.regexp_replace(line, _BARE_NAN, r'$1"\\u0000$2"')
    v = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), marked, F.lit("}"))), "$.v", "variant")
    listed = F.try_parse_json(F.concat(F.lit("["), marked, F.lit("]")))
    alone = listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    is_object = alone & F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))

    def present(key: str) -> Column:
        t = _variant_type(F.col("_v"), key)
        found = t.isNotNull() & (t != "VOID")
        if mend and key not in TEXT_COLUMNS:
            found &= ~((t == "STRING") & (F.try_variant_get(F.col("_v"), f"$.{key}", "string") == _MISSING))
        return found

    def type_of(key: str) -> Column:
        return _variant_type(F.col("_v"), key)

    integral = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
    id_val = F.try_variant_get(F.col("_v"), "$.id", "long")
    id_ok = ~present("id") | (type_of("id").isin(integral) & _int_ok(id_val))

    sal_type = type_of("salary")
    sal_text = F.try_variant_get(F.col("_v"), "$.salary", "string")
    sal_num = F.try_variant_get(F.col("_v"), "$.salary", "double")
    # A text that looks like the mark is none unless the line had a bare NaN.
    sal_marked = F.col("_nan") & (sal_text == _NAN_MARK)
    salary = (
        F.when(~present("salary"), F.lit(None).cast("double"))
        .when(sal_type == "STRING", F.when(sal_marked, F.lit(float("nan"))).when(sal_text.rlike(_DECIMAL), sal_text.try_cast("double")))
        .when(sal_type.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"), sal_num)
    )
    salary_ok = ~present("salary") | salary.isNotNull()

    ts_text = F.try_variant_get(F.col("_v"), "$.registration_dttm", "string")
    ts = _instant(ts_text, mend)
    ts_ok = ~present("registration_dttm") | ((type_of("registration_dttm") == "STRING") & ts.isNotNull())

    texts_ok = F.lit(True)
    for c in TEXT_COLUMNS:
        texts_ok = texts_ok & (~present(c) | (type_of(c) == "STRING"))

    blank = line.rlike(_BLANK)
    status = (
        F.when(blank, "blank")
        .when(~F.col("_obj"), "quarantine")
        .when(id_ok & salary_ok & ts_ok & texts_ok, "row")
        .otherwise("quarantine")
    )
    reason = F.when(~F.col("_obj"), "not_json").otherwise("bad_value")
    typed = {
        "registration_dttm": ts,
        "id": id_val.cast("int"),
        "salary": salary,
        **{c: F.try_variant_get(F.col("_v"), f"$.{c}", "string") for c in TEXT_COLUMNS},
    }
    parsed = lines.withColumn("_v", v).withColumn("_nan", line.rlike(_BARE_NAN)).withColumn("_obj", is_object).withColumn("status", status)
    ok = F.col("status") == "row"
    return parsed.select(
        *lines.columns,
        "status",
        F.when(F.col("status") == "quarantine", reason).alias("reason"),
        *[F.when(ok, typed[c]).alias(c) for c in USER_COLUMNS],
    )


def parse_export_lines(lines: DataFrame, mend: bool = False) -> DataFrame:
    """Parse a raw_lines-shaped table (file_format 'csv' or 'json') in one pass.

    The typing expressions are large; filter the result only after
    materialising it (``materialized_parse``), since a filter on ``status``
    pushed below the parse would repeat the parse for every reference.
    """
    csv = parse_csv_lines(lines.where(F.col("file_format") == "csv"), mend=mend)
    js = parse_json_lines(lines.where(F.col("file_format") == "json"), mend=mend)
    return csv.unionByName(js)


def materialized_parse(parsed: DataFrame) -> DataFrame:
    """Parsed lines written once, by status and without the raw line, so that
    quarantine and accepted rows are cut from one parse pass."""
    from tablegate.session import new_work_dir

    spark, folder, parsed = parsed.sparkSession, new_work_dir(parsed.sparkSession, "parsed-lines"), parsed.drop("line")
    parsed.write.partitionBy("status").parquet(folder)
    return spark.read.schema(parsed.schema).parquet(folder)
