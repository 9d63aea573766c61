"""Column expressions for number text, times and digests.

Time expressions use day arithmetic instead of the session time zone, so results are UTC whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
ISO_SECONDS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"

_EPOCH = "1970-01-01"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(col) -> Column:
    """NULL or the empty string. A lone space is not blank."""
    c = _c(col)
    return c.isNull() | (c == F.lit(""))


def blank_to_null(col) -> Column:
    c = _c(col)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def _int_value(c: Column) -> Column:
    digits = F.regexp_extract(c, r"^\s*([+-]?[0-9]+)\s*$", 1)
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def int_text_ok(col) -> Column:
    """Blank, or an optionally signed decimal integer with optional surrounding white space."""
    c = _c(col)
    return is_blank(c) | _int_value(c).isNotNull()


def parse_int(col, blank_value=None, dtype: str = "bigint") -> Column:
    """Typed value of integer text; blank gives ``blank_value`` (NULL by default)."""
    c = _c(col)
    blank = F.lit(blank_value) if blank_value is not None else F.lit(None)
    return F.when(is_blank(c), blank).otherwise(_int_value(c)).cast(dtype)


def iso_seconds_to_epoch(col) -> Column:
    """'yyyy-MM-ddTHH:mm:ss' read as UTC, in epoch seconds (double); NULL when not of that form."""
    c = _c(col)
    day = F.try_to_date(c.substr(1, 10), "yyyy-MM-dd")
    hh = c.substr(12, 2).try_cast("int")
    mm = c.substr(15, 2).try_cast("int")
    ss = c.substr(18, 2).try_cast("int")
    valid = c.rlike(ISO_SECONDS_TEXT) & day.isNotNull() & (hh < 24) & (mm < 60) & (ss < 60)
    seconds = F.unix_date(day).cast("long") * 86400 + hh * 3600 + mm * 60 + ss
    return F.when(valid, seconds.cast("double"))


def iso_text_ok(col) -> Column:
    """Blank, or text of the form yyyy-MM-ddTHH:mm:ss naming a real instant."""
    c = _c(col)
    return is_blank(c) | iso_seconds_to_epoch(c).isNotNull()


def _whole_seconds(epoch_seconds) -> Column:
    return F.floor(_c(epoch_seconds)).cast("long")


def epoch_to_text(epoch_seconds, sep: str = "T") -> Column:
    """Epoch seconds as UTC 'yyyy-MM-dd<sep>HH:mm:ss', truncated toward earlier time; NULL stays NULL."""
    secs = _whole_seconds(epoch_seconds)
    days = F.floor(secs / F.lit(86400)).cast("long")
    tod = secs - days * 86400
    day = F.date_add(F.lit(_EPOCH).cast("date"), days.cast("int"))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(sep),
                    two(F.floor(tod / 3600)), F.lit(":"),
                    two(F.floor((tod % 3600) / 60)), F.lit(":"),
                    two(tod % 60))


def epoch_year(epoch_seconds) -> Column:
    """UTC calendar year of an epoch-seconds instant."""
    secs = _whole_seconds(epoch_seconds)
    days = F.floor(secs / F.lit(86400)).cast("int")
    return F.year(F.date_add(F.lit(_EPOCH).cast("date"), days)).cast("int")


def timestamp_to_text(ts, sep: str = " ") -> Column:
    """A timestamp as UTC 'yyyy-MM-dd HH:mm:ss', fractions dropped."""
    micros = F.unix_micros(_c(ts))
    return epoch_to_text(F.floor(micros / F.lit(1_000_000)), sep)


def digest(content, algo: str) -> Column:
    """Lower-case hex digest of a binary column: md5, sha1, sha256, sha384 or sha512."""
    c = _c(content)
    algo = algo.lower()
    if algo == "md5":
        return F.md5(c)
    if algo == "sha1":
        return F.sha1(c)
    if algo.startswith("sha") and algo[3:] in ("224", "256", "384", "512"):
        return F.sha2(c, int(algo[3:]))
    raise ValueError(f"unsupported digest: {algo}")


def digest_by_name(content, algo_col) -> Column:
    """Digest chosen per row by an algorithm-name column; NULL for names other than md5, sha1, sha256."""
    a = F.lower(_c(algo_col))
    return (F.when(a == "md5", F.md5(content))
            .when(a == "sha1", F.sha1(content))
            .when(a == "sha256", F.sha2(content, 256)))
