"""Normalization, counting and keyword matching for prompt text."""

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the separators U+001C to U+001F; the highest code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The first lookahead rejects visible ASCII so most characters skip the large character class.
# The second skips an ordinary single space between words, which needs no replacement.
_WHITESPACE_PATTERN = f"(?=[^!-~])(?! [!-~])[{WHITESPACE}]+"
_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"

# Lowercase letters that match an ASCII letter case-insensitively: long s and dotless i.
_CASE_VARIANTS = {"ſ": "s", "ı": "i"}


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace to one space; null becomes ''."""
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), _WHITESPACE_PATTERN, " ")
    )


def clean_text(text: Column | str) -> Column:
    """Lowercase the text and apply :func:`normalize_whitespace`."""
    return normalize_whitespace(F.lower(text))


def clean_label(column_name: str) -> Column:
    """Trim the named column for BI tools, replacing null and the string 'nan' with ''."""
    text = "`" + column_name.replace("`", "``") + "`"
    last = f"substr({text}, -1)"
    stripped = f"btrim({text}, '{WHITESPACE}')"
    # Fast path: most values start and end with visible ASCII, a much cheaper check than trimming.
    is_trimmed = f"{text} >= '!' AND {text} <= '~' AND {last} >= '!' AND {last} <= '~'"
    return F.expr(f"""CASE
            WHEN {is_trimmed} AND {text} <> 'nan' THEN {text}
            WHEN {stripped} <> 'nan' THEN {stripped}
            ELSE ''
        END""")


def _count_occurrences(text: Column, ascii_character: str) -> Column:
    return F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(ascii_character))
    )


def word_count(normalized_text: Column) -> Column:
    """Count the words in the output of :func:`normalize_whitespace` or :func:`clean_text`."""
    return F.when(normalized_text == "", 0).otherwise(
        _count_occurrences(normalized_text, " ") + 1
    )


def question_count(text: Column) -> Column:
    """Count the ASCII question marks."""
    return _count_occurrences(text, "?")


def words(text: Column | str) -> Column:
    """Tokenize the text into maximal runs of Unicode letters, marks and numbers, in order."""
    return F.regexp_extract_all(text, F.lit(f"{_WORD_CHARACTER}+"), 0)


def fold_case_variants(cleaned_text: Column) -> Column:
    """Case-fold already lowercased text so that ASCII keywords match it case-insensitively."""
    folded = cleaned_text
    for variant, letter in _CASE_VARIANTS.items():
        folded = F.replace(folded, F.lit(variant), F.lit(letter))
    is_ascii = F.octet_length(cleaned_text) == F.length(cleaned_text)
    return F.when(is_ascii, cleaned_text).otherwise(folded)


def fold_keyword(keyword: str) -> str:
    """Lowercase and case-fold a keyword to match the output of :func:`fold_case_variants`."""
    return keyword.lower().translate(str.maketrans(_CASE_VARIANTS))


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Return whether any keyword is a substring of ``text``. Keywords are matched literally."""
    conditions = [text.contains(keyword) for keyword in keywords]
    return reduce(or_, conditions) if conditions else F.lit(False)


def contains_word(text: Column, phrase: str) -> Column:
    """Return whether ``phrase`` occurs in ``text`` as a whole-word match."""
    return text.rlike(f"(?<!{_WORD_CHARACTER}){re.escape(phrase)}(?!{_WORD_CHARACTER})")
