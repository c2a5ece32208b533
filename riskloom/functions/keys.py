"""Entity key formats and date text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer keys are 'CUST' followed by exactly eight ASCII digits.
CUSTOMER_KEY_PATTERN = r"\ACUST[0-9]{8}\z"


def customer_key_well_formed(key: Column) -> Column:
    return F.coalesce(key.rlike(CUSTOMER_KEY_PATTERN), F.lit(False))


def customer_number(key: Column) -> Column:
    """The eight digits of a well-formed customer key as a number, else null."""
    return F.when(customer_key_well_formed(key), F.substring(key, 5, 8).cast("bigint"))


def strict_date(text: Column) -> Column:
    """A calendar date when the text is exactly ``yyyy-MM-dd`` with a valid
    month and day; null for anything else."""
    shaped = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))


# Policy keys are 'POL', the owner's eight customer digits and a two-digit
# sequence; product codes are the upper-cased first three letters of the
# policy type followed by a number.
POLICY_KEY_PATTERN = r"\APOL[0-9]{10}\z"
PRODUCT_CODE_PATTERN = r"\A[A-Z]{3}[0-9]+\z"


def customer_key(number: Column) -> Column:
    """``CUST`` followed by the number zero-padded to eight digits."""
    return F.format_string("CUST%08d", number.cast("bigint"))


def policy_key(customer_digits: Column, sequence: Column) -> Column:
    return F.format_string("POL%08d%02d", customer_digits.cast("bigint"), sequence.cast("int"))


def product_code_prefix(policy_type: Column) -> Column:
    return F.upper(F.substring(policy_type, 1, 3))


def days_before(as_of: Column, days: Column) -> Column:
    """The date ``days`` before ``as_of``, as ``yyyy-MM-dd`` text."""
    return F.date_format(F.date_sub(as_of, days.cast("int")), "yyyy-MM-dd")


def date_after(start: Column, days: Column) -> Column:
    """The date ``days`` after ``start``, as ``yyyy-MM-dd`` text."""
    return F.date_format(F.date_add(start, days.cast("int")), "yyyy-MM-dd")
