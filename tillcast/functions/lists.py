"""Column expressions for lists stored as strings.

A list cell is either a literal, such as ``['a', "b", 12]``, or plain comma-separated text. Malformed literals are
treated as plain text. These expressions avoid higher-order functions, so they all support whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.text import empty_as_null, strip

SEPARATOR = ", "

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lists.
_VALUE_PATTERN = r"""(?:'[^']*+'|"[^"]*+"|[+-]?[0-9]++)"""
_LIST_LITERAL_PATTERN = (
    rf"(?U)\A\s*+\[\s*+(?:{_VALUE_PATTERN}\s*+(?:,\s*+{_VALUE_PATTERN}\s*+)*+)?\]\s*+\z"
)

# Fast path: most literals contain a single word and only need their brackets and quotes stripped.
_WORD_PATTERN = r"""[^\s'"\[\]]++"""
_ONE_WORD_LITERAL_PATTERN = (
    rf"""(?U)\A\[(?:'{_WORD_PATTERN}'|"{_WORD_PATTERN}"|[0-9]++)\]\z"""
)

# In a well-formed literal, group 2 captures an unquoted value: verbatim in the first pattern, trimmed in the second.
_ELEMENT_PATTERN = (
    r"""(?U)[\[,]\s*+(['"]?+)((?<=')[^']*+|(?<=")[^"]*+|[+-]?[0-9]++)\1"""
)
_TRIMMED_ELEMENT_PATTERN = r"""(?Us)[\[,]\s*+(['"]?+)\s*+(.*?)\s*+\1(?=\s*+[,\]])"""


def is_list_literal(cell: Column) -> Column:
    """Check whether the cell is a bracketed, comma-separated list of integers or quoted strings."""
    return cell.contains("[") & cell.rlike(_LIST_LITERAL_PATTERN)


def split_on_commas(text: Column) -> Column:
    """Split text on commas, trimming each element and dropping blanks."""
    return F.regexp_extract_all(text, F.lit(r"(?U)[^,\s](?:[^,]*[^,\s])?"), 0)


def list_elements(cell: Column) -> Column:
    """Parse a list cell into an array, preserving order and duplicates. Null becomes an empty array."""
    return (
        F.when(cell.isNull(), F.array().cast("array<string>"))
        .when(
            is_list_literal(cell),
            F.regexp_extract_all(cell, F.lit(_ELEMENT_PATTERN), 2),
        )
        .otherwise(split_on_commas(cell))
    )


def flatten_list(cell: Column) -> Column:
    """Join a list literal's trimmed elements into one string, or trim plain text. Return null if blank."""
    elements = F.array_remove(
        F.regexp_extract_all(cell, F.lit(_TRIMMED_ELEMENT_PATTERN), 2), ""
    )
    return empty_as_null(
        F.when(
            cell.startswith("[") & cell.rlike(_ONE_WORD_LITERAL_PATTERN),
            F.btrim(cell, F.lit("[]'\"")),
        )
        .when(is_list_literal(cell), F.array_join(elements, SEPARATOR))
        .otherwise(strip(cell))
    )


def list_contains(cell: Column, word: str) -> Column:
    """Check whether any trimmed list element equals the ASCII ``word``, ignoring case. Return false for null."""
    word_pattern = rf"(?i-uU:{re.escape(word)})"
    padded_word = rf"\s*+{word_pattern}\s*+"
    element = rf"""(?:'{padded_word}'|"{padded_word}"|{padded_word})\s*+[,\]]"""
    in_literal = rf"(?={_LIST_LITERAL_PATTERN})\s*+\[\s*+(?:(?!{element}){_VALUE_PATTERN}\s*+,\s*+)*+{element}"
    in_plain_text = rf"(?!{_LIST_LITERAL_PATTERN})(?:.*,)?{padded_word}(?:,|\z)"
    return F.when(
        cell.rlike(word_pattern),
        cell.rlike(rf"(?Us)\A(?:{in_literal}|{in_plain_text})"),
    ).otherwise(False)


def distinct_pieces(text: Column) -> Column:
    """Deduplicate comma-separated values in first-seen order, dropping blanks. Return null if none remain."""
    joined = F.array_join(F.array_distinct(split_on_commas(text)), SEPARATOR)
    return empty_as_null(F.when(text.contains(","), joined).otherwise(strip(text)))
