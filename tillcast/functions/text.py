"""Column expressions for free text and inconsistently formatted labels."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# String values treated as true in exported flags.
TRUE_WORDS = ("true", "1", "y", "yes", "t")

# Colour and size suffixes in product descriptions. "turqoise" is a misspelling found in the exports.
COLOUR_WORDS = (
    "white black beige turquoise turqoise blue red green pink yellow orange purple grey gray brown navy "
    "gold silver cream multi khaki burgundy"
).split()
SIZE_WORDS = "xs s m l xl xxl xxxl one-size onesize".split()
SIZE_PATTERNS = ["[0-9]+", "[0-9]+[x×][0-9]+", r"[0-9]+(\.[0-9]+)?(ml|l|cm|mm|kg|g)"]


def strip(text: Column) -> Column:
    """Trim all Unicode whitespace; Spark's built-in ``trim`` leaves tabs and non-breaking spaces."""
    return F.regexp_extract(text, r"(?Us)\S(?:.*\S)?", 0)


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def extract_full_match(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, else null. Unpadded matches evaluate only one regex."""
    trimmed_match = F.regexp_extract(text, rf"(?U)\A\s*+({pattern})\s*+\z", 1)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text).when(
        trimmed_match != "", trimmed_match
    )


def is_one_of(text: Column, words: Iterable[str]) -> Column:
    """Check whether the text equals one of the ASCII ``words``, ignoring case. Return false for null."""
    choices = "|".join(re.escape(word) for word in words)
    return F.coalesce(text.rlike(rf"(?i)\A(?:{choices})\z"), F.lit(False))


def truthy(flag: Column) -> Column:
    """Parse a flag of any type as a boolean: true for numbers that truncate to 1 and strings in ``TRUE_WORDS``."""
    text = flag.cast("string")
    number = text.try_cast("double")
    is_string_or_boolean = F.typeof(flag).isin("string", "boolean")
    return F.when(is_string_or_boolean, is_one_of(strip(text), TRUE_WORDS)).otherwise(
        F.coalesce((number >= 1) & (number < 2), F.lit(False))
    )


def recode(text: Column, mapping: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``mapping``, leaving others unchanged."""
    if not mapping:
        return text
    lookup_map = F.create_map(
        *[F.lit(word) for pair in mapping.items() for word in pair]
    )
    return F.coalesce(F.try_element_at(lookup_map, text), text)


def category_from_text(description: Column) -> Column:
    """Extract the capitalised product name: the text before the first comma, without trailing colours and sizes.

    For example, ``red t-SHIRT Blue XL, cotton`` becomes ``Red T-shirt``. Return null if no words remain.
    """
    descriptor = rf"(?iu)\A(?:{'|'.join(COLOUR_WORDS + SIZE_WORDS + SIZE_PATTERNS)})\z"
    words = F.regexp_extract_all(
        F.substring_index(description, ",", 1), F.lit(r"(?U)\S+"), 0
    )
    name_length = F.array_max(
        F.transform(
            words, lambda word, index: F.when(~word.rlike(descriptor), index + 1)
        )
    )
    return F.array_join(F.transform(F.slice(words, 1, name_length), _capitalise), " ")


def _capitalise(word: Column) -> Column:
    return F.concat(F.upper(F.left(word, F.lit(1))), F.lower(F.substr(word, F.lit(2))))
