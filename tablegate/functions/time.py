"""Calendar helpers that do not depend on the session time zone.

Instants are reduced to UTC days and hours with epoch arithmetic, so a job
gives the same answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The instant at the start of the UTC hour holding ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_HOUR_US)) * F.lit(_HOUR_US))


def utc_month(ts: Column) -> Column:
    """'YYYY-MM' of the UTC month holding ``ts``; null for null."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_instant(times: Column) -> Column:
    """A time without zone (``timestamp_ntz``) as the instant it names in UTC."""
    return F.concat(times.cast("string"), F.lit("Z")).cast("timestamp")


def parse_day_first(text: Column) -> Column:
    """'DD/MM/YYYY HH:MM' as that minute in UTC; anything else, or an impossible time, gives null."""
    shaped = text.rlike(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$")
    return F.when(shaped, F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("dd/MM/yyyy HH:mmX")))


def parse_utc_timestamp(text: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SSZ' or 'YYYY-MM-DD HH:MM:SS' as a UTC instant.

    Anything else, or an impossible date or time, gives null.
    """
    shaped = text.rlike(r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}Z| \d{2}:\d{2}:\d{2})$")
    iso = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8), F.lit("Z"))
    return F.when(shaped, F.try_to_timestamp(iso, F.lit("yyyy-MM-dd HH:mm:ssX")))
