"""Normalisation and format rules for user record fields (JVM expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender values the format check accepts, exactly as written.
GENDERS = ["Female", "Male", "Non-binary"]

_EDGE_SPACE = r"^\s+|\s+$"
_MDY = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_YMD = r"^(\d{4})-(\d{2})-(\d{2})$"
_IPV4 = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"


def strip_edges(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalized_email(c: Column) -> Column:
    """Trimmed and lower-cased; null when null or empty after trimming."""
    e = F.lower(strip_edges(c))
    return F.when(e != "", e)


def normalized_card(c: Column) -> Column:
    """Card number without spaces and dashes; null when fewer than 13 remain."""
    digits = F.regexp_replace(c, r"[ \-]", "")
    return F.when(F.length(digits) >= 13, digits)


def _calendar_date(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws("-", F.lpad(y, 4, "0"), F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def mdy_date(text: Column) -> Column:
    """M/D/YYYY (1-2 digit month and day, 4-digit year) as a date, else null."""
    parts = [F.regexp_extract(text, _MDY, i) for i in (1, 2, 3)]
    return F.when(text.rlike(_MDY), _calendar_date(parts[2], parts[0], parts[1]))


def ymd_date(text: Column) -> Column:
    parts = [F.regexp_extract(text, _YMD, i) for i in (1, 2, 3)]
    return F.when(text.rlike(_YMD), _calendar_date(parts[0], parts[1], parts[2]))


def birth_date(text: Column) -> Column:
    """Free-text birthdate as a date: trimmed M/D/YYYY or YYYY-MM-DD naming a
    real calendar date; anything else gives null."""
    t = F.trim(text)
    return F.coalesce(mdy_date(t), ymd_date(t))


def email_ok(c: Column) -> Column:
    """Exactly one '@', something before it, a '.' after it, no white space."""
    at = F.instr(c, "@")
    return (
        (F.size(F.split(c, "@", -1)) == 2)
        & (at > 1)
        & (F.instr(F.substring_index(c, "@", -1), ".") > 0)
        & ~c.rlike(r"\s")
    )


def ipv4_ok(c: Column) -> Column:
    octets = [F.regexp_extract(c, _IPV4, i).cast("int") for i in (1, 2, 3, 4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    return c.rlike(_IPV4) & in_range


def gender_ok(c: Column) -> Column:
    return c.isin(GENDERS)


def card_ok(c: Column) -> Column:
    return c.rlike(r"^\d{13,19}$")


def birthdate_ok(c: Column) -> Column:
    return mdy_date(c).isNotNull()


def decimal_number(text: Column) -> Column:
    """The double a text holds if it is a plain decimal number or NaN, else null.

    A cast alone would also take Java's number suffixes and hexadecimal floats.
    """
    return F.when(text.rlike(r"(?i)^([+-]?(\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan)$"), text.try_cast("double"))
