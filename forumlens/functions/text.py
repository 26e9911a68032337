"""Text functions: tokens for word statistics, white-space word counts, host names.

Tokens follow one rule everywhere in the library: the text is lower-cased and split into
maximal runs of Unicode letters and digits, so ``doesn't`` gives ``doesn`` and ``t`` and
``zarn-kel`` gives ``zarn`` and ``kel``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word token: a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"

# A white-space separated token, as Python's str.split() cuts text: everything but white
# space, where white space is Unicode white space plus the ASCII information separators.
NON_SPACE_PATTERN = r"[^\s\x{85}\p{Z}\x{1c}-\x{1f}]+"

# Words dropped from title statistics on top of the stop words (the prefixes of ask and show posts).
TITLE_NOISE_WORDS = ("ask", "hn", "show")


def word_tokens(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Array of the words of ``text``: what matches ``pattern`` in the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def whitespace_word_count(text: Column) -> Column:
    """Number of white-space separated tokens in ``text`` (0 for empty or NULL text)."""
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(NON_SPACE_PATTERN), 0)), F.lit(0)).cast("int")


def link_host(link: Column) -> Column:
    """Normalised host of an absolute http(s) link, NULL for anything else.

    The host is the part after ``://`` up to the first ``/``, ``?`` or ``#``, without a
    ``:port``, lower-cased, with one leading ``www.`` removed.
    """
    raw = F.regexp_extract(link, r"(?i)^https?://([^/?#]*)", 1)
    host = F.lower(F.regexp_replace(raw, r":[^:]*$", ""))
    host = F.regexp_replace(host, r"^www\.", "")
    return F.when(link.rlike(r"(?i)^https?://"), host)
