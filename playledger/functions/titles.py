"""Game title parsing: series, sequel number, subtitle and edition."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions import ColumnOrName
from playledger.functions.text import (
    normalize_nfkd,
    lower_case,
    match_key,
    normalize_words,
)

# Title suffixes that indicate another edition of the same game.
EDITION_WORDS = (
    "anniversary",
    "bundle",
    "collection",
    "complete",
    "definitive",
    "deluxe",
    "edition",
    "gold",
    "goty",
    "hd",
    "plus",
    "redux",
    "remake",
    "remastered",
    "special",
    "ultimate",
)

_EDITION = "|".join(EDITION_WORDS)
_ROMAN_ONES = ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix")
_ROMAN_NUMERALS = [
    "x" * (number // 10) + _ROMAN_ONES[number % 10] for number in range(1, 40)
]
_SEQUEL_NUMBER = rf"\d+|(?=[ivx])x{{0,3}}(?:{'|'.join(_ROMAN_ONES)})"
_WORD_SEPARATOR = r"[^\p{L}\p{M}\p{N}]"


def _strip_article_and_suffixes(title: ColumnOrName, suffix: str) -> Column:
    """Strip a leading 'The' and all trailing words matching the `suffix` regex. The first remaining word is kept."""
    stripped = F.regexp_replace(title, r"(?i)^\h*(?:the\h+)?", "")
    return F.regexp_replace(
        stripped,
        rf"(?i)(?:\h++(?:{suffix})(?!\p{{L}}|\p{{N}}))++{_WORD_SEPARATOR}*+$|\h+$",
        "",
    )


def _main_title(title: ColumnOrName) -> Column:
    return F.regexp_replace(title, r"(?s)(?<=\S)(?::|\h[-–—]\h).*", "")


def base_edition(title: ColumnOrName) -> Column:
    """Strip the leading article and edition suffixes: 'The Sky Yard 2 HD' becomes 'Sky Yard 2'."""
    return _strip_article_and_suffixes(title, _EDITION)


def series_name(title: ColumnOrName) -> Column:
    """Strip the article, subtitle, edition and sequel number: 'Sky Yard II: Night Plus' becomes 'Sky Yard'."""
    return _strip_article_and_suffixes(
        _main_title(title), f"{_EDITION}|{_SEQUEL_NUMBER}"
    )


def series_key(title: ColumnOrName) -> Column:
    """Build a key for matching series: 'The Sky-Yard II HD' becomes 'sky yard'."""
    return _key_or_title(normalize_words(series_name(normalize_nfkd(title))), title)


def title_key(title: ColumnOrName) -> Column:
    """Build a key for matching titles of the same game: 'The Sky-Yard II HD' becomes 'skyyard2'."""
    words = F.split(normalize_words(base_edition(normalize_nfkd(title))), " ")
    return _key_or_title(F.array_join(F.transform(words, _roman_to_arabic), ""), title)


def _key_or_title(key: Column, title: ColumnOrName) -> Column:
    """Fall back to the title's `match_key` if the key is empty, as it is for titles without letters or digits."""
    return F.coalesce(F.nullif(key, F.lit("")), match_key(title))


def _roman_to_arabic(word: Column) -> Column:
    """Convert a lowercase Roman numeral to digits, leaving other words unchanged."""
    number = F.array_position(F.lit(_ROMAN_NUMERALS), word)
    return F.when(number > 0, number.cast("string")).otherwise(word)


def instalment(title: ColumnOrName) -> Column:
    """Extract a title's sequel number, up to 99: 'Sky Yard II: Night Plus' returns 2.

    The series name alone and its editions return 1. Spin-offs and yearly editions return null.
    """
    number_pattern = rf"(?i)\h([1-9]\d?|[ivx]+){_WORD_SEPARATOR}*+$"
    number = lower_case(
        F.regexp_extract(base_edition(_main_title(title)), number_pattern, 1)
    )
    return F.ifnull(
        _roman_to_arabic(number).try_cast("int"),
        F.when(base_edition(title) == series_name(title), 1),
    )
