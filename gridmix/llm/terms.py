"""Terms of texts as SQL expressions: runs of ASCII letters, digits and characters beyond ASCII."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def terms(text: Column) -> Column:
    """All terms of a text in order, lower-cased; none for NULL."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN_TERMS), "")
