"""Text helpers: column-name normalisation, blank keys, white space and city-name folding."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space removed by ``strip_unicode_space``: space, tab, line breaks, vertical
# tab, form feed, the file/group/record/unit separators, NEL, NBSP, Ogham space, the U+2000
# block spaces, line and paragraph separators, narrow NBSP, medium mathematical space and
# ideographic space.
_UNICODE_SPACE = (
    "[\\s\\x0b\\x1c-\\x1f\\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(name: str) -> str:
    """A column header as a trusted column name: stripped, lower-cased, spaces to '_'."""
    return name.strip().lower().replace(" ", "_")


def blank_sql(name: str) -> str:
    """SQL text of ``is_blank`` for a column name."""
    q = f"`{name}`"
    return f"({q} IS NULL OR trim(CAST({q} AS STRING)) = '')"


def is_blank(c: Column | str) -> Column:
    """NULL, or empty after removing leading and trailing U+0020 spaces (a tab is not blank)."""
    if isinstance(c, str):
        return F.expr(blank_sql(c))
    return c.isNull() | (F.trim(c.cast("string")) == F.lit(""))


def strip_unicode_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    pattern = f"^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$"
    return F.regexp_replace(_col(c), pattern, "")


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points (an emoji counts once)."""
    return F.char_length(_col(c))


@lru_cache(maxsize=1)
def _accent_map() -> tuple[str, str]:
    """(precomposed letters, base letters) for every BMP character whose canonical
    decomposition (NFD) is one base character followed only by combining marks."""
    src, dst = [], []
    for cp in range(0x00C0, 0x3000):
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if len(nfd) < 2 or unicodedata.combining(nfd[0]):
            continue
        if all(unicodedata.category(m).startswith("M") for m in nfd[1:]):
            src.append(ch)
            dst.append(nfd[0])
    return "".join(src), "".join(dst)


def strip_accents(c: Column | str) -> Column:
    """NFD with combining marks dropped, so an accented name written composed or
    decomposed folds to the same unaccented text.

    Precomposed letters map to their base letter with ``translate`` (a map derived from the
    Unicode decomposition data); combining marks left over from already decomposed text are
    then removed. Both steps run in the JVM.
    """
    src, dst = _accent_map()
    return F.regexp_replace(F.translate(_col(c), src, dst), "\\p{M}+", "")


def city_key(c: Column | str) -> Column:
    """Fold a city name: no accents, lower case, no trailing ' / xx' state suffix, spaces
    trimmed and inner runs of white space made one space."""
    folded = F.lower(strip_accents(c))
    no_suffix = F.regexp_replace(folded, " / [a-z]{2}$", "")
    return F.trim(F.regexp_replace(F.trim(no_suffix), "\\s+", " "))


def city_fold_simple(c: Column | str) -> Column:
    """Lower case, no accents, spaces trimmed (used to count distinct city texts)."""
    return F.trim(F.lower(strip_accents(c)))
