"""Text cleaning. Trimming strips only plain spaces (U+0020); tabs and non-breaking spaces are preserved."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions import ColumnOrName, as_column

_NOT_ALPHANUMERIC = r"[^\p{L}\p{Nd}]+"


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim text and replace empty strings with null."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is null, empty or all spaces."""
    return F.isnull(text) | (F.trim(text) == "")


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase text using Unicode collation. Plain `lower` would depend on the JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def match_key(name: ColumnOrName) -> Column:
    """Build a trimmed, lowercase key for matching names across sources."""
    return lower_case(F.trim(name))


def normalize_nfkd(text: ColumnOrName) -> Column:
    """Apply Unicode compatibility decomposition (NFKD), which separates accents into combining marks."""

    @F.arrow_udf("string")
    def decompose(batch: pa.Array) -> pa.Array:
        return pc.utf8_normalize(batch, "NFKD")

    # Spark has no Unicode normalisation. ASCII is already normalised, so send only non-ASCII text to the Python UDF.
    non_ascii_text = F.when(F.octet_length(text) > F.length(text), as_column(text))
    return F.coalesce(decompose(non_ascii_text), text)


def loose_key(name: ColumnOrName) -> Column:
    """Build a lowercase alphanumeric key from a name, removing accents, punctuation and whitespace."""
    return F.regexp_replace(lower_case(normalize_nfkd(name)), _NOT_ALPHANUMERIC, "")


def normalize_words(text: ColumnOrName) -> Column:
    """Convert `normalize_nfkd` output to lowercase, unaccented words separated by single spaces."""
    unaccented = F.regexp_replace(lower_case(text), r"[\p{M}'’]+", "")
    return F.trim(F.regexp_replace(unaccented, _NOT_ALPHANUMERIC, " "))


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except the digits 0 to 9."""
    return F.regexp_replace(text, "[^0-9]+", "")


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct trigrams (three consecutive code points) in the text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))
