"""Typing of feed text: ids, decimal-comma coordinates and whole numbers.

Every field of the feed arrives as text.  These expressions turn it into
typed columns without a Python UDF, so that they run inside whole-stage
codegen.  A value that cannot be read becomes null instead of failing the
job (ANSI casts would otherwise throw).

Parsing is split in two steps: ``strip_text`` (one ``btrim`` per field) and
the parsers, which take an already stripped column.  Callers project the
stripped text first; Catalyst keeps that projection separate because the
parsers refer to it several times, so each field is trimmed once and the
generated code stays small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: ASCII white space, the
# information separators, NEL, NBSP and the Unicode space separators.
WHITESPACE_CHARS = "".join(
    [chr(c) for c in (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x1C, 0x1D, 0x1E, 0x1F, 0x85, 0xA0, 0x1680)]
    + [chr(c) for c in range(0x2000, 0x200B)]
    + [chr(c) for c in (0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
)

_VISIBLE_RE = r"\A[!-~]*\z"
_DECIMAL_RE = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$"
_WHOLE_RE = r"^[+-]?[0-9]+$"

# Largest epoch millisecond that still is a valid timestamp (9999-12-31).
MAX_EPOCH_MS = 253_402_300_799_999
_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode included.

    Trimming a set of characters costs far more than a look at the text, so
    text of visible ASCII characters only, as nearly all of a feed is, stays
    as it is.
    """
    c = _col(col)
    return F.when(c.rlike(_VISIBLE_RE), c).otherwise(F.btrim(c, F.lit(WHITESPACE_CHARS)))


def clean_id(col: Column | str, null_as_empty: bool = True) -> Column:
    """Trimmed id text; a missing id becomes '' unless ``null_as_empty`` is off."""
    s = strip_text(col)
    return F.coalesce(s, F.lit("")) if null_as_empty else s


def decimal_text(stripped: Column | str) -> Column:
    """Stripped coordinate text with the decimal comma turned into a point."""
    return F.replace(_col(stripped), F.lit(","), F.lit("."))


def parse_decimal_stripped(t: Column | str) -> Column:
    """Read stripped decimal text (point or comma) as double; null if unreadable.

    Signs, exponents, 'nan' and 'inf' are accepted, as a float parser does.
    """
    t = decimal_text(t)
    return F.when(t.rlike(_DECIMAL_RE), t.try_cast("double"))


def parse_decimal(col: Column | str) -> Column:
    """Read a coordinate written with a decimal comma or point; null if unreadable."""
    return parse_decimal_stripped(strip_text(col))


def parse_whole_stripped(t: Column | str) -> Column:
    """Read stripped whole-number text (optional sign) as bigint; else null.

    Whole numbers beyond the bigint range are clamped to it, so that range
    checks downstream still reject them.
    """
    t = _col(t)
    is_whole = t.rlike(_WHOLE_RE)
    v = t.try_cast("bigint")
    return (
        F.when(t.isNull() | ~is_whole, F.lit(None).cast("bigint"))
        .when(v.isNotNull(), v)
        .when(t.startswith("-"), F.lit(_LONG_MIN))
        .otherwise(F.lit(_LONG_MAX))
    )


def parse_whole(col: Column | str) -> Column:
    """Text holding a whole number (blanks around allowed) as bigint, or null."""
    return parse_whole_stripped(strip_text(col))


def int_or_zero(whole: Column) -> Column:
    """A parsed whole number as int, clamped to the int range; 0 when null."""
    # least and greatest skip nulls, so the clamp is guarded explicitly.
    clamped = F.when(whole.isNotNull(), F.least(F.greatest(whole, F.lit(-(2**31))), F.lit(2**31 - 1)))
    return F.coalesce(clamped.cast("int"), F.lit(0))


def parse_int_or_zero(col: Column | str) -> Column:
    """Whole number as int, clamped to the int range; 0 when missing or not whole."""
    return int_or_zero(parse_whole(col))


def epoch_ms_to_ts(ms: Column, positive_only: bool) -> Column:
    """Epoch milliseconds to a timestamp; null outside the timestamp range.

    With ``positive_only`` a value <= 0 also gives null.
    """
    lo = F.lit(1) if positive_only else F.lit(-62_135_596_800_000)
    ok = (ms >= lo) & (ms <= F.lit(MAX_EPOCH_MS))
    return F.when(ok, F.timestamp_millis(ms))


def parse_epoch_ms(col: Column | str, positive_only: bool = False) -> Column:
    """Text holding whole epoch milliseconds to a timestamp, or null."""
    return epoch_ms_to_ts(parse_whole(col), positive_only)
