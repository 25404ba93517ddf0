"""Column expressions for text normalisation.

Every helper takes and returns a ``Column`` built from Spark built-ins, so the
work stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "missing" in a CSV export, as the pandas CSV reader
# treats them by default.  A value is missing only when it equals one of
# these strings exactly.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters that Python's str.isspace() accepts: ASCII tab to carriage
# return, the separators U+001C to U+001F, space, U+0085, U+00A0, U+1680,
# U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def null_if_missing(c: Column) -> Column:
    """Null when the text equals a missing-value token, else the text."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_space(c: Column) -> Column:
    """Remove Unicode white space at both ends (``str.strip()``)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


# A private-use character and a space, put before every letter that follows a
# non-letter so that ``initcap`` starts a word there; removed afterwards.
_WORD_MARK = "\ue000 "


def title_case(c: Column) -> Column:
    """Capitalise every run of letters and lower-case the rest (``str.title()``).

    Spark's ``initcap`` only starts a new word after a space, so
    ``guinea-bissau`` would stay ``Guinea-bissau``.  A marked space is put
    before each letter that follows a non-letter, ``initcap`` runs on the
    whole text, and the marks are taken out again, which gives Python's
    ``Guinea-Bissau`` and ``Côte D'Ivoire`` with built-in expressions only.
    """
    marked = F.regexp_replace(c, r"(?<=\P{L})(?=\p{L})", _WORD_MARK)
    return F.regexp_replace(F.initcap(marked), _WORD_MARK, "")
