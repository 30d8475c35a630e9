"""Expressions for stripping whitespace, title-casing and parsing day-offset suffixes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    initcap,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    trim,
    when,
)

# Every character with the Unicode White_Space property, and the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_ALREADY_TITLE_CASE = r"\A[A-Z]\p{Ll}*+(?:[ '-][A-Z]\p{Ll}*+)*+\z"
_RUNS_FOLLOW_SPACES = r"\A\p{LC}*+[!-@]*+(?: \p{LC}*+[!-@]*+)*+\z"
_UNCASED_EXCEPT_SPACE = r"\P{LC}(?<![ \p{IsLowercase}\p{IsUppercase}])"
# Marks, apostrophes and dots end a run of letters, but do not make a preceding sigma word-final.
_NON_FINAL_SIGMA = r"Σ(?=[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}'‘’.:·]++\p{LC})"
_WORD_BREAK = "\x01 "
_DAY_OFFSET = r"[+-][0-9]++\z"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Title-case every run of cased letters: ``o'neil 3rd`` becomes ``O'Neil 3Rd``.

    ``initcap`` has the full Unicode case mappings but only starts a word after a space, so a
    sentinel ending in a space is temporarily inserted after each uncased non-space character.
    The sentinel's first character is itself uncased, so input that contains it is preserved.
    """
    text = regexp_replace(text, _NON_FINAL_SIGMA, "σ")
    with_word_breaks = regexp_replace(text, _UNCASED_EXCEPT_SPACE, "$0" + _WORD_BREAK)
    return replace(initcap(with_word_breaks), lit(_WORD_BREAK))


def standardise(text: Column) -> Column:
    """Strip and title-case text. Blank text becomes empty and null stays null.

    The first two branches are equivalent fast paths for the most common inputs.
    """
    return (
        when(text.rlike(_ALREADY_TITLE_CASE), text)
        .when(text.rlike(_RUNS_FOLLOW_SPACES), initcap(trim(text)))
        .otherwise(title_case(strip(text)))
    )


def without_day_offset(description: Column) -> Column:
    """Remove the day-offset suffix to get the base name: ``Carnival+2`` becomes ``Carnival``."""
    return regexp_replace(description, _DAY_OFFSET, "")


def day_offset(description: Column) -> Column:
    """Extract the signed day offset from the end of a description, or null if there is none."""
    return regexp_substr(description, lit(_DAY_OFFSET)).try_cast("int")
