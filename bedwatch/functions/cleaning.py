"""Column expressions that turn feed text into typed values.

Every function takes and returns a ``Column`` and stays inside Spark's
generated code: no Python runs per row. A conversion *fails* when its input
is present and its output is null; the row rules turn that into a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from bedwatch.schemas import DEC

# Texts that mean "no value" in the feeds, compared exactly (no trimming).
MISSING_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null",
                  "None", "#N/A", "#NA", "<NA>")
# A decimal number: optional sign, digits, optional fraction, spaces around.
NUMBER_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"
# A number equal to the sentinel: -999999 with any leading zeros and any
# all-zero fraction (-999999.0, -0999999.00), spaces around.
SENTINEL_PATTERN = r"^\s*-0*999999(\.0+)?\s*$"
# The three accepted date layouts, matched on the whole text.
DATE_LAYOUTS = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
)
# Flag spellings, compared after lower-casing and trimming.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_number_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number (see NUMBER_PATTERN)."""
    return _col(c).rlike(NUMBER_PATTERN)


def parse_decimal(c: Column | str, dtype=DEC) -> Column:
    """Text to decimal(18,6), rounding half up; null when not a number or
    when it has more integer digits than the type holds."""
    c = _col(c)
    # The cast itself ignores surrounding white space.
    return F.when(is_number_text(c), c.try_cast(dtype))


def null_missing(c: Column | str) -> Column:
    """The missing-value rule: null, empty, a missing token, or a number equal
    to -999999 (so -999999.0 too) become null; other text is kept as is."""
    c = _col(c)
    missing = (c == "") | c.isin(*MISSING_TOKENS) | c.rlike(SENTINEL_PATTERN)
    return F.when(~missing, c)


def parse_feed_date(c: Column | str) -> Column:
    """Date text in one of the three layouts; null for anything else,
    including impossible dates and surrounding spaces."""
    c = _col(c)
    return F.coalesce(*[F.when(c.rlike(pattern), F.try_to_date(c, fmt))
                        for pattern, fmt in DATE_LAYOUTS])


def point_parts(c: Column | str) -> tuple[Column, Column]:
    """Longitude and latitude of a ``POINT (lon lat)`` text.

    Drops the first six characters, strips parentheses at both ends and splits
    on a single space; the first piece is the longitude, the second the
    latitude. Both are null unless both pieces are numbers.
    """
    c = _col(c)
    body = F.regexp_replace(F.substring(c, 7, 1 << 30), r"^[()]+|[()]+$", "")
    pieces = F.split(body, " ", -1)
    lon = parse_decimal(F.get(pieces, 0))
    lat = parse_decimal(F.get(pieces, 1))
    ok = lon.isNotNull() & lat.isNotNull()
    return F.when(ok, lon), F.when(ok, lat)


def parse_flag(c: Column | str) -> Column:
    """Yes/no text to boolean; null for any other spelling."""
    word = F.lower(strip_spaces(c))
    return (F.when(word.isin(*TRUE_WORDS), F.lit(True))
            .when(word.isin(*FALSE_WORDS), F.lit(False)))


def round_half_up(c: Column | str, places: int) -> Column:
    """Round a decimal half away from zero (2.5 -> 3)."""
    return F.round(_col(c), places)


def whole_number_text(c: Column | str) -> Column:
    """Show a decimal as a whole number, ties to even (2.5 -> "2")."""
    return F.bround(_col(c), 0).cast("decimal(38,0)").cast("string")
