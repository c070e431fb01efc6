"""Name normalization expressions for matching spelling variants."""

import re
import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each accented lowercase Latin letter to its unaccented base letter.
_BASE_LETTERS = {
    chr(code_point): match[1].lower()
    for code_point in range(0xC0, 0x250)
    if (
        match := re.match(
            r"LATIN SMALL LETTER ([A-Z]) WITH ", unicodedata.name(chr(code_point), "")
        )
    )
}
# Matches the text to strip from a person's name: quoted nicknames, combining marks and apostrophes.
_NICKNAME_AND_MARKS_PATTERN = r"\"[^\"]*\"|[\p{M}'’]"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_name(text: Column) -> Column:
    """Normalize a person's name to lowercase words without accents, nicknames or punctuation."""
    unaccented = F.translate(
        F.lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(unaccented, _NICKNAME_AND_MARKS_PATTERN, ""),
            r"\P{L}+",
            " ",
        )
    )
