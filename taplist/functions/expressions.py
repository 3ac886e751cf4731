"""Scalar column expressions used across the catalogue jobs.

Everything here builds a ``Column`` from built-in Spark functions, so it stays
inside whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Characters treated as white space when trimming user input: ASCII blanks,
# CR/LF/tab/VT/FF, and the Unicode space separators including the
# ideographic space U+3000 and the byte-order mark.
_WS = r"[\s\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"
_TRIM_PATTERN = rf"^{_WS}+|{_WS}+$"

UUID_V4_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}$"
EMAIL_PATTERN = r"^[^\s@]+@[^\s@]+\.[^\s@]+$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_2dp(total, n) -> Column:
    """Mean ``total / n`` rounded half up to two places, as decimal(3,2); 0 when n is 0.

    Integer arithmetic avoids binary rounding: (200*total + n) div (2*n) is
    the mean times 100 rounded half up, for non-negative totals.
    """
    total, n = col_(total).cast("long"), col_(n).cast("long")
    hundredths = F.floor((F.lit(200) * total + n) / (F.lit(2) * n))
    value = (hundredths.cast("decimal(10,0)") / F.lit(100)).cast("decimal(3,2)")
    return F.when(n > 0, value).otherwise(F.lit(0).cast("decimal(3,2)"))


def abv_decode(c="abv") -> Column:
    """Stored abv (percentage times ten) to the percentage as double; null stays null."""
    return (col_(c) / F.lit(10)).cast("double")


def abv_encode(text: Column) -> Column:
    """A trimmed decimal text to the stored form, ten times the value, decimal(10,2); null if it does not fit."""
    return (utrim(text).try_cast("decimal(12,4)") * F.lit(10)).try_cast("decimal(10,2)")


def utrim(c) -> Column:
    """Trim every kind of Unicode white space at both ends (Spark's trim keeps tabs and U+3000)."""
    return F.regexp_replace(col_(c), _TRIM_PATTERN, "")


def is_uuid_v4(c) -> Column:
    c = col_(c)
    return F.coalesce(c.rlike(UUID_V4_PATTERN), F.lit(False))


def is_email(c) -> Column:
    c = col_(c)
    return F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def utc_text(ts, sep: str = " ", fraction: str = "trim") -> Column:
    """Render a timestamp instant as UTC wall-clock text, independent of the session zone.

    ``fraction='trim'`` drops trailing zeros of the microseconds (and the dot
    when none remain); ``fraction='six'`` always prints six digits.
    """
    micros = F.unix_micros(col_(ts))
    day = F.floor(micros / F.lit(MICROS_PER_DAY))
    in_day = micros - day * F.lit(MICROS_PER_DAY)
    secs = F.floor(in_day / F.lit(1_000_000))
    frac = in_day - secs * F.lit(1_000_000)
    date_text = F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd")
    clock = F.concat_ws(
        ":",
        _two(F.floor(secs / 3600)),
        _two(F.floor(secs / 60) % 60),
        _two(secs % 60),
    )
    six = F.lpad(frac.cast("string"), 6, "0")
    if fraction == "six":
        frac_text = F.concat(F.lit("."), six)
    else:
        frac_text = F.when(frac == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.regexp_replace(six, "0+$", "")))
    return F.when(micros.isNotNull(), F.concat(date_text, F.lit(sep), clock, frac_text))


def search_text_ts(ts) -> Column:
    """A timestamp as the catalogue's text form: 'YYYY-MM-DD HH:MM:SS[.ffffff]+00' in UTC."""
    return F.concat(utc_text(ts, " ", "trim"), F.lit("+00"))


def search_text_decimal(c) -> Column:
    """A decimal as text without trailing fractional zeros (65.00 -> '65', 65.50 -> '65.5')."""
    text = col_(c).cast("string")
    return F.when(
        text.contains("."), F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", "")
    ).otherwise(text)


def cursor_text(ts, id_col) -> Column:
    """Keyset cursor: UTC 'YYYY-MM-DDTHH:MM:SS.ffffffZ', '::', then the id."""
    return F.concat(utc_text(ts, "T", "six"), F.lit("Z::"), col_(id_col))


def contains_pattern(c, pattern: str) -> Column:
    """True when the column contains ``pattern``, matched case-insensitively.

    Inside the pattern % matches any run and _ any one character, and nothing
    is escaped (a backslash is an ordinary character).  Null columns never match.
    """
    literal = pattern.replace("\\", "\\\\")
    return F.coalesce(col_(c).ilike(f"%{literal}%"), F.lit(False))


def stable_uuid(*parts) -> Column:
    """A UUID-v4-shaped id derived from md5 of the parts joined by ':'.

    Parts are Columns, or strings taken as literal text.  The same inputs
    always give the same id, so reruns of a batch do not mint new keys.  Hex
    digit 13 is set to 4 and digit 17 to 8 to match the v4 shape.
    """
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    h = F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(F.lit("8"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


_IPV4 = r"(?:(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:[.](?!$)|$)){4}$"


def client_of(ip) -> Column:
    """The client behind an address: IPv4 as it is, also when mapped into IPv6; of other IPv6 addresses the first 56 bits.

    Providers hand out whole IPv6 ranges, so addresses that share these bits
    (14 lower-case hex digits) are one client.  Text that is no address stays as it is.
    """
    ip = col_(ip)
    mapped = F.regexp_extract(ip, f"(?i)^::ffff:({_IPV4})", 1)
    groups = F.regexp_replace(F.lower(ip), f"(?<=:){_IPV4}", "0:0")  # a dotted end lies beyond the first 56 bits
    halves = F.split(groups, "::")
    part = lambda k: F.filter(F.split(F.coalesce(F.get(halves, F.lit(k)), F.lit("")), ":"), lambda g: g != "")
    left, right = part(0), part(1)
    given, short = F.size(left) + F.size(right), F.size(halves) == 2
    valid = F.when(short, given <= 7).otherwise(given == 8) & groups.rlike("^(?:[0-9a-f]{1,4}(?::(?!$)|::|$)|^::)+$") & (F.size(halves) <= 2) & groups.contains(":")
    whole = F.concat(left, F.array_repeat(F.lit("0"), F.greatest(8 - given, F.lit(0))), right)
    digits = F.substring(F.array_join(F.transform(whole, lambda g: F.lpad(g, 4, "0")), ""), 1, 14)
    return F.when(mapped != "", mapped).when(valid, digits).otherwise(ip)
