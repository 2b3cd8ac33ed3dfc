"""Trimming, case conversion and fingerprinting for text cells."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode's White_Space characters and the ASCII separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Unicode's Cased and Case_Ignorable properties, for use inside a regex character class.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_CASE_IGNORABLE = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}'.:\xb7\u0387\u2018\u2019\u2024\u2027"

_ASCII_TITLE_CASE_PATTERN = r"\A[A-Z][a-z]*+(?:[ -@]++[A-Z][a-z]*+)*+\z"
_ASCII_WORDS_PATTERN = r"\A[A-Za-z ]*+\z"
_NON_FINAL_SIGMA_PATTERN = rf"([{_CASED}])Σ(?=[{_CASE_IGNORABLE}]++[{_CASED}])"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace of any kind; ``trim`` removes only spaces.

    ``btrim`` decodes the entire string, so it is skipped for cells that start and end with a visible ASCII byte.
    """
    first_visible, last_visible = (
        F.substring(text.cast("binary"), pos, 1).between(b"!", b"~") for pos in (1, -1)
    )
    return F.when(first_visible & last_visible, text).otherwise(
        F.btrim(text, F.lit(WHITESPACE))
    )


def title_case(text: Column) -> Column:
    """Title-case text, starting a new word after every uncased character: ``o'neil/2nd`` becomes ``O'Neil/2Nd``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted after each uncased character and
    removed afterwards. Most cells are already title-cased or contain only ASCII words, and take a fast path.
    """
    # A temporary space would make a non-final sigma look word-final, so lowercase those first.
    normalized = F.when(
        text.contains("Σ"), F.regexp_replace(text, _NON_FINAL_SIGMA_PATTERN, "$1σ")
    ).otherwise(text)
    padded = F.regexp_replace(normalized, f"[^{_CASED}]", "$0 ")
    return (
        F.when(text.rlike(_ASCII_TITLE_CASE_PATTERN), text)
        .when(text.rlike(_ASCII_WORDS_PATTERN), F.initcap(text))
        .otherwise(F.regexp_replace(F.initcap(padded), " ( ?)", "$1"))
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters A to Z."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def fingerprint(*columns: str) -> Column:
    """Return a 32-byte SHA-256 hash of the column values. Null and ``''`` hash differently."""
    serialized = F.to_json(
        F.struct(*sorted(columns)), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    return F.unhex(F.sha2(serialized, 256))
