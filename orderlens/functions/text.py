"""Review text normalisation and tokenisation expressions.

Whitespace and word-character classes are spelled out so that the JVM regex engine splits
exactly where Python's ``str.split()`` and ``\\w`` do (Java's ``\\s`` and ``\\w`` differ from
both on Unicode input).
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, functions as F, types as T

# UDF bodies travel to Python workers by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters Python treats as whitespace in str.split()/str.strip().
WS_CLASS = (r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
WS_RUN = f"[{WS_CLASS}]+"
NON_WS = f"[^{WS_CLASS}]"
# A term is a maximal run of two or more letters, digits or underscores.
WORD_RUN = r"[\p{L}\p{N}_]{2,}"

_MARKS: dict[int, None] | None = None


def _combining_marks() -> dict[int, None]:
    global _MARKS
    if _MARKS is None:
        _MARKS = {cp: None for cp in range(0x110000) if unicodedata.category(chr(cp)) == "Mn"}
    return _MARKS


def fold_text(s: str | None) -> str:
    """Lower-case, decompose (NFD) and drop combining marks (category Mn)."""
    if s is None:
        return ""
    return unicodedata.normalize("NFD", s.lower()).translate(_combining_marks())


def strip_accents(s: str | None) -> str | None:
    """Decompose (NFD) and drop combining marks, keeping case."""
    if s is None:
        return None
    return unicodedata.normalize("NFD", s).translate(_combining_marks())


@F.pandas_udf(T.StringType())
def fold_text_udf(s: pd.Series) -> pd.Series:
    return s.map(fold_text)


def review_text(title: str = "review_comment_title", message: str = "review_comment_message") -> Column:
    """Title and message joined by one space (NULL counts as empty), lower-cased and
    accent-free.  A review with neither gives a single space."""
    joined = F.concat(F.coalesce(F.col(title), F.lit("")), F.lit(" "), F.coalesce(F.col(message), F.lit("")))
    plain = joined.rlike(r"\A[\x00-\x7F]*\z")
    # Only other texts are sent to Python.
    return F.coalesce(F.when(plain, F.lower(joined)), fold_text_udf(F.when(~plain, joined)))


def has_text(c: str) -> Column:
    """1 when the field holds any non-whitespace character, else 0 (NULL gives 0)."""
    return F.coalesce(F.col(c), F.lit("")).rlike(NON_WS).cast("int")


def whitespace_tokens(c: Column | str) -> Column:
    """Maximal runs of non-whitespace; punctuation stays attached."""
    c = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(c, WS_RUN), lambda t: F.length(t) > 0)


def count_content_tokens(c: Column | str, stop_words: list[str]) -> Column:
    """Whitespace tokens longer than one character that are not stop words (repeats count)."""
    return F.size(F.filter(whitespace_tokens(c),
                           lambda t: (F.length(t) > 1) & ~t.isin(stop_words))).cast("int")


def word_terms(c: Column | str, stop_words: list[str]) -> Column:
    """Runs of two or more Unicode word characters, minus stop words (repeats kept)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.filter(F.regexp_extract_all(c, F.lit(WORD_RUN), 0), lambda t: ~t.isin(stop_words))
