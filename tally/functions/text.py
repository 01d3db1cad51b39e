"""Column expressions on text.  All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_when_contains(c: str | Column, fragment: str) -> Column:
    """``''`` when the text contains ``fragment``, otherwise the text (null stays null)."""
    c = col(c)
    return F.when(c.contains(fragment), F.lit("")).otherwise(c)


def blank_on_full_match(c: str | Column, pattern: str) -> Column:
    """``''`` when the whole text matches the regular expression ``pattern``."""
    c = col(c)
    return F.when(c.rlike(rf"\A(?:{pattern})\z"), F.lit("")).otherwise(c)


def cut_before_hyphen(c: str | Column) -> Column:
    """Text before the first hyphen that follows at least one character.

    ``Alpha-1`` and ``Alpha-Beta-2`` give ``Alpha``; ``Alpha/Beta`` and
    ``-x`` are kept; ``''`` and null give null.  Written with ``locate`` and
    ``substring`` rather than a regular expression, so it stays in generated
    code and costs one scan of the text.
    """
    c = col(c)
    pos = F.locate("-", c, 2)
    return (F.when(c.isNull() | (c == ""), F.lit(None).cast("string"))
            .when(pos > 0, c.substr(F.lit(1), pos - 1))
            .otherwise(c))


def regex_extract_or_null(c: str | Column, pattern: str, group: int = 1) -> Column:
    """Capture group ``group`` of the first match, or null when nothing matches."""
    c = col(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def regex_test(c: str | Column, pattern: str) -> Column:
    """Regular expression match as a boolean; null text gives false."""
    return F.coalesce(col(c).rlike(pattern), F.lit(False))


def is_ascii_digits(c: str | Column) -> Column:
    """True when the whole text is one or more ASCII digits; null gives false."""
    return regex_test(c, r"\A[0-9]+\z")


def strip_white_space(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"\A\s+|\s+\z", "")


def integer_text_or_null(c: str | Column, to: str = "bigint") -> Column:
    """Parse text as an integer of type ``to`` after trimming white space.

    Valid text is an optional sign and one or more ASCII digits within the
    range of the type; anything else gives null rather than an error.
    """
    trimmed = strip_white_space(c)
    return F.when(trimmed.rlike(r"\A[+-]?[0-9]+\z"), trimmed.try_cast(to))


def last_four_digit_year(c: str | Column) -> Column:
    """The last run of four ASCII digits in the text as an int, or null."""
    c = col(c)
    pattern = r"(?s)\A.*([0-9]{4})"
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1).cast("int"))


def contains_word(c: str | Column, word: str) -> Column:
    """True when the text holds ``word`` as a whole run of letters, case ignored.

    Both sides are lower-cased with Unicode rules; a match may not touch
    another letter on either side, so ``Harbor,`` matches ``harbor`` and
    ``harbors`` does not.
    """
    pattern = r"(?<!\p{L})\Q" + word.lower().replace("\\E", "") + r"\E(?!\p{L})"
    return regex_test(F.lower(col(c)), pattern)
