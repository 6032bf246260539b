"""Strict text parsing for raw feed values.

Every parser returns NULL for text it cannot read instead of failing the job,
so a dirty row never aborts a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
NUMBER_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
MONTH_IN_NAME = r"(\d{4}-\d{2})"
# White space removed around raw values: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip(c: Column) -> Column:
    """Remove outer white space (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def parse_time(c: Column, trim: bool = True) -> Column:
    """A real calendar time written ``yyyy-MM-dd HH:mm:ss``, else NULL.

    The strict parser demands two-digit fields and rejects impossible dates
    such as February 31 or hour 24; with the length fixed at 19 characters it
    also rejects other layouts (``T`` separators, US dates, extra digits or
    fractions).  Read as wall time in the session zone, which jobs pin to UTC.
    """
    t = strip(c) if trim else c
    return F.when(F.length(t) == 19, F.try_to_timestamp(t, F.lit(TIME_FORMAT)))


def parse_number(c: Column) -> Column:
    """A decimal number written as text, else NULL."""
    t = strip(c)
    return F.when(t.rlike(NUMBER_SHAPE), t.try_cast("double"))


def parse_whole(c: Column, type_name: str) -> Column:
    """A whole number written as text that fits ``type_name``, else NULL.

    An integral cast accepts only an optional sign and ASCII digits, so
    ``1.0``, ``1e2`` or ``NA`` give NULL.  Blank text is not cast: a failed cast
    raises and catches an error for every row, and feeds leave many fields blank.
    """
    t = strip(c)
    return F.when(t != "", t.try_cast(type_name))


def source_month(source_file: Column) -> Column:
    """The ``YYYY-MM`` a monthly feed file is named for."""
    return F.regexp_substr(source_file, F.lit(MONTH_IN_NAME))


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is one JSON object and nothing else; NULL counts as false.

    JSON parsing stops at the end of the first value, so the text is read as the first item
    of a list that ends in the text's own hash: whatever follows the value either breaks the
    list or moves the hash from its place.  An object may repeat a name (see
    :func:`fareline.session.accept_repeated_names`).
    """
    seal = F.xxhash64(text)
    sealed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")))
    opens = F.ltrim(text, F.lit(WHITE_SPACE)).startswith("{")
    return F.coalesce(opens & (F.try_variant_get(sealed, "$[1]", "bigint") == seal), F.lit(False))


# A JSON text is a sequence of strings, numbers and what stands between them.
JSON_TOKENS = r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'


# Exponents, and numbers that may be longer than a decimal holds.
ODD_NUMBERS = r"[0-9][eE][-+0-9]|[0-9.]{38}"


def _plain_number(number: Column) -> Column:
    """A JSON number without an exponent; as a marked string of digits and a power of ten if it is too long."""
    lower = F.lower(number)
    mantissa, power = F.substring_index(lower, "e", 1), F.split_part(lower, F.lit("e"), F.lit(2))
    digits = F.ltrim(F.translate(mantissa, "-.", ""), F.lit("0"))
    core = F.rtrim(digits, F.lit("0"))
    last = (F.when(power == "", 0).otherwise(power.try_cast("bigint")) + F.length(digits) - F.length(core)
            - F.length(F.split_part(mantissa, F.lit("."), F.lit(2))))
    sign = F.when(lower.startswith("-"), "-").otherwise("")
    below = F.greatest(-last, F.lit(0)).cast("int")  # digits after the point
    padded = F.lpad(core, F.greatest(F.length(core), below + 1), "0")
    whole = F.concat(F.left(padded, F.length(padded) - below), F.repeat(F.lit("0"), F.greatest(last, F.lit(0)).cast("int")))
    plain = F.when(below > 0, F.concat(whole, F.lit("."), F.right(padded, below))).otherwise(whole)
    return (F.when(core == "", "0").when(F.length(core) + F.abs(last) < 38, F.concat(sign, plain))
            .otherwise(F.concat(F.lit('"\\u0001'), sign, core, F.lit("e"), F.coalesce(last.cast("string"), power), F.lit('"'))))


def json_key(text: Column) -> Column:
    """One text per JSON value: ``1``, ``1.0`` and ``1e0`` agree, as do names in any order.

    Numbers are compared by their digits, never rounded.
    """
    tokens = F.regexp_extract_all(text, F.lit(JSON_TOKENS), F.lit(0))
    plain = F.array_join(F.transform(tokens, lambda t: F.when(t.rlike("^-?[0-9]"), _plain_number(t)).otherwise(t)), "")
    return F.to_json(F.try_parse_json(F.when(text.rlike(ODD_NUMBERS), plain).otherwise(text)))
