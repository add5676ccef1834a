"""Column-level cleaning functions for raw text feeds.

Every function maps a raw text ``Column`` to a cleaned ``Column`` built only from
built-in Spark expressions, so cleaning stays inside whole-stage code generation and
never leaves the JVM. Casts use ``try_cast`` semantics: a value that cannot be
converted becomes NULL instead of failing the job (ANSI mode is on by default in
Spark 4), and :func:`lakeprep.operators.conform.cast_failures` counts those values.

Text rules
    ``trim``   strip edge spaces
    ``id``     trim, then upper case
    ``email``  trim, then lower case
    ``title``  trim, then capitalise each space-separated word (``initcap``)
Number rules (``num`` is the trimmed text read as a signed decimal)
    ``int``    ``num`` truncated toward zero, NULL outside the int range
    ``dec``    ``num`` rounded half away from zero to ``DECIMAL(10,2)``
Time rules
    ``ts``     trimmed ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` naming a real
               instant, as ``TIMESTAMP_NTZ``; anything else is NULL
    ``date``   the date part of ``ts``
Other
    ``boolean`` yes/no words, else a number compared with zero
    ``map``     case-insensitive recode of listed spellings; everything else,
                NULL included, passes through unchanged (no trimming)
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal written in plain digits: optional sign, digits with an optional
# fraction, or a bare fraction.  Thousands separators and exponents are rejected.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The two accepted time layouts; the calendar check is left to the cast.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# Words read as booleans by ``clean_boolean`` (compared in lower case).
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

DECIMAL_10_2 = "decimal(10,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Strip leading and trailing spaces."""
    return F.trim(_col(c))


def clean_identifier(c: Column | str) -> Column:
    """Trim and upper-case an identifier, plate or licence number."""
    return F.upper(F.trim(_col(c)))


def clean_email(c: Column | str) -> Column:
    """Trim and lower-case an e-mail address."""
    return F.lower(F.trim(_col(c)))


def clean_title(c: Column | str) -> Column:
    """Trim, then capitalise each space-separated word and lower-case the rest.

    Hyphenated words keep one capital: ``'WINSTON-SALEM'`` gives ``'Winston-salem'``.
    """
    return F.initcap(F.trim(_col(c)))


def number_text(c: Column | str) -> Column:
    """The trimmed text when it is a plain signed decimal, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t)


def number_sign(c: Column | str) -> Column:
    """Exact sign (-1, 0 or 1) of a raw number, NULL when it is not a number.

    Computed from the text itself, so neither rounding nor overflow can move a
    value across zero.
    """
    return sign_of_number_text(number_text(c))


def sign_of_number_text(t: Column) -> Column:
    """Sign of a text already accepted by :func:`number_text`."""
    # Once signs, zeros and the point are removed, a zero leaves nothing behind.
    return (
        F.when(t.isNull(), F.lit(None).cast("int"))
        .when(F.translate(t, "+-0.", "") == "", F.lit(0))
        .when(t.startswith("-"), F.lit(-1))
        .otherwise(F.lit(1))
    )


def parse_number(c: Column | str, type_name: str = "decimal(38,10)") -> Column:
    """The raw number cast to ``type_name``; NULL when it is not a number or overflows."""
    return _try_cast(number_text(c), type_name)


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def cast_integer(c: Column | str) -> Column:
    """Integer part of the raw number (truncated toward zero); NULL outside the int range."""
    return int_of_number_text(number_text(c))


def int_of_number_text(t: Column) -> Column:
    """Truncate on the text: keep the sign and the digits before the point, so no
    rounding step can carry a long fraction up to the next integer."""
    whole = F.substring_index(t, ".", 1)
    whole = F.when(whole.isin("", "+", "-"), F.concat(whole, F.lit("0"))).otherwise(whole)
    return _try_cast(whole, "int")


def cast_decimal(c: Column | str, type_name: str = DECIMAL_10_2) -> Column:
    """Raw number rounded half away from zero to ``type_name``; NULL on overflow."""
    return _try_cast(number_text(c), type_name)


def parse_timestamp(c: Column | str) -> Column:
    """``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` as a zone-free timestamp, else NULL."""
    t = F.trim(_col(c))
    return _try_cast(F.when(t.rlike(TIMESTAMP_PATTERN), t), "timestamp_ntz")


def parse_date(c: Column | str) -> Column:
    """Date part of :func:`parse_timestamp`."""
    return F.to_date(parse_timestamp(c))


def cast_boolean(c: Column | str) -> Column:
    """Yes/no words (any case, trimmed) or a number: zero is false, any other number true."""
    t = F.lower(F.trim(_col(c)))
    sign = number_sign(c)
    return (
        F.when(t.isin(*TRUE_WORDS), F.lit(True))
        .when(t.isin(*FALSE_WORDS), F.lit(False))
        .when(sign.isNotNull(), sign != 0)
        .otherwise(F.lit(None).cast("boolean"))
    )


def standardize(c: Column | str, spellings: Mapping[str, str] | Sequence[str]) -> Column:
    """Recode listed spellings, ignoring letter case only, to their canonical value.

    ``spellings`` maps each accepted spelling to its canonical value; a plain
    sequence lists canonical values that only need their letter case fixed.
    Each canonical value always matches itself. Values are not trimmed, and
    unmatched values (NULL included) pass through unchanged.
    """
    if not isinstance(spellings, Mapping):
        spellings = {v: v for v in spellings}
    table: dict[str, str] = {}
    for canonical in spellings.values():
        table.setdefault(canonical.upper(), canonical)
    for spelling, canonical in spellings.items():
        table[spelling.upper()] = canonical
    raw = _col(c)
    lookup = F.create_map(*[F.lit(x) for kv in sorted(table.items()) for x in kv])
    return F.coalesce(F.try_element_at(lookup, F.upper(raw)), raw)


def date_key(c: Column | str) -> Column:
    """A date or timestamp as a ``YYYYMMDD`` integer."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def default_null(c: Column | str, value) -> Column:
    """Replace NULL with ``value``."""
    return F.coalesce(_col(c), F.lit(value))
