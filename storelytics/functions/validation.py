"""Column rules the store applies to untrusted input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sign-up and sign-in email form: one or more of a-z and the code points
# 0x2E to 0x5F, '@', one ASCII letter-or-digit label, '.', two or three
# lower-case letters, and at most one trailing newline.
EMAIL_PATTERN = r"\A[a-z\x2E-\x5F]+@[a-zA-Z0-9]+\.[a-z]{2,3}\n?\z"

# A wallet address: 40 hexadecimal digits, optionally after '0x'.
WALLET_PATTERN = r"\A(0x)?[0-9a-fA-F]{40}\z"

# A price: optionally signed decimal with at most one point and at least
# one digit, an optional exponent, surrounded by optional (Unicode) white space.
PRICE_PATTERN = r"(?U)\A\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"

# An integer written as text: optional sign and digits, (Unicode) white space around.
INTEGER_TEXT_PATTERN = r"(?U)\A\s*([+-]?[0-9]+)\s*\z"


def is_blank(c: Column) -> Column:
    """Null or the empty string (white space alone is not blank)."""
    return c.isNull() | (F.length(c) == 0)


def first_error(*rules: tuple[Column, Column]) -> Column:
    """The message of the first rule whose condition holds, else null."""
    expr = None
    for cond, message in rules:
        expr = F.when(cond, message) if expr is None else expr.when(cond, message)
    return expr


def missing_fields(fields: list[tuple[str, str]]) -> Column:
    """'Field {f} is missing.' for the first null or empty field, else null.

    ``fields`` holds (column, field name shown in the message) pairs.
    """
    return first_error(*[(is_blank(F.col(c)), F.lit(f"Field {label} is missing."))
                         for c, label in fields])


def parse_price(raw: Column) -> Column:
    """The price as a double, or null when it is not a valid, positive and finite number."""
    number = F.regexp_extract(raw, PRICE_PATTERN, 1)
    value = number.try_cast("double")
    return F.when(raw.rlike(PRICE_PATTERN) & (value > 0) & (value < F.lit(float("inf"))), value)


def variant_to_long(v: Column) -> Column:
    """Coerce a JSON value to an integer as the store does.

    Integers as is, fractions truncated toward zero, true 1 and false 0,
    strings of optional sign and digits with white space around; anything
    else (null, other strings, objects, arrays) gives null.
    """
    kind = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    return (F.when(kind == "STRING",
                   F.when(as_text.rlike(INTEGER_TEXT_PATTERN),
                          F.regexp_extract(as_text, INTEGER_TEXT_PATTERN, 1).try_cast("bigint")))
            .when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("bigint"))
            .when(kind.startswith("OBJECT") | kind.startswith("ARRAY") | (kind == "VOID"), F.lit(None).cast("bigint"))
            .otherwise(F.try_variant_get(v, "$", "bigint")))


def exceeds_long(v: Column) -> Column:
    """Whether a JSON value coerces to a whole number above the largest 64-bit one."""
    kind = F.schema_of_variant(v)
    digits = F.regexp_extract(F.try_variant_get(v, "$", "string"), INTEGER_TEXT_PATTERN, 1)
    number = (F.when(kind == "STRING", digits.try_cast("double"))
              .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), F.try_variant_get(v, "$", "double")))
    return (number >= 2.0 ** 63) & (number < F.lit(float("inf")))
