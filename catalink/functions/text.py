"""String column functions: trimming, null markers, match keys, trigrams."""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, plus the information
# separators U+001C..U+001F, which Python's str.strip also removes.
_WS = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                        0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def utrim(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(_WS))


def null_marker(col: Column | str, tokens) -> Column:
    """Trimmed value, or null when its lower-cased form is a null marker."""
    t = utrim(col)
    # Lower case never has fewer characters, so longer values need no comparison.
    short = F.length(t) <= max(map(len, tokens), default=0)
    return F.when(short & F.lower(t).isin(list(tokens)), F.lit(None)).otherwise(t)


def clean_value(col: Column | str, name: str, cfg) -> Column:
    """Trim, then null markers unless ``name`` is exempt."""
    if name in cfg.exempt_columns:
        return utrim(col)
    return null_marker(col, cfg.null_tokens)


def blank_to_null(col: Column) -> Column:
    return F.when(col == "", F.lit(None)).otherwise(col)


_NON_KEY = re.compile(r"[^a-z0-9]")


def match_key(value: str | None) -> str:
    """Compatibility-decompose, keep ASCII, lower-case, keep [a-z0-9]."""
    if not value:
        return ""
    ascii_text = unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")
    return _NON_KEY.sub("", ascii_text.lower())


@cache
def _letters() -> tuple[str, str, dict[str, str]]:
    """Non-ASCII characters that stand for one letter or digit of a match key, these letters in the same order, and
    the characters that stand for several."""
    forms = {c: match_key(c) for c in map(chr, range(0x80, sys.maxunicode + 1)) if unicodedata.decomposition(c)}
    one = {c: form for c, form in forms.items() if len(form) == 1}
    return "".join(one), "".join(one.values()), {c: form for c, form in forms.items() if len(form) > 1}


def normalize_name(col: Column | str) -> Column:
    """Match key of a name (see :func:`match_key`).

    Spark has no Unicode compatibility decomposition, but a character's ASCII
    letters do not depend on its neighbours, so they are looked up.
    """
    c = F.col(col) if isinstance(col, str) else col
    marked, letters, several = _letters()
    spelt = F.array_join(F.transform(F.regexp_extract_all(c, F.lit("(?s)."), F.lit(0)), lambda x: F.coalesce(
        F.element_at(F.from_json(F.lit(json.dumps(several)), "map<string,string>"), x), x)), "")
    plain = (F.when(c.rlike(r"^[\x00-\x7F]*$"), c)
             .otherwise(F.translate(F.when(F.translate(c, "".join(several), "") != c, spelt).otherwise(c), marked, letters)))
    return F.coalesce(F.lower(F.regexp_replace(plain, "[^A-Za-z0-9]", "")), F.lit(""))


def trigram_array(key: Column | str) -> Column:
    """Sorted distinct trigrams of two blanks + key + one blank; '' gives []."""
    k = F.col(key) if isinstance(key, str) else key
    padded = F.concat(F.lit("  "), k, F.lit(" "))
    grams = F.transform(F.sequence(F.lit(1), F.length(padded) - F.lit(2)),
                        lambda i: F.substring(padded, i, F.lit(3)))
    return (F.when(k.isNull() | (F.length(k) == 0), F.array().cast("array<string>"))
            .otherwise(F.array_sort(F.array_distinct(grams))))


def shared_and_union(a: Column, b: Column) -> tuple[Column, Column]:
    """Sizes of the intersection and union of two trigram arrays."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return inter, union


def similarity(a: Column, b: Column) -> Column:
    """Trigram Jaccard similarity of two trigram arrays, 0 when both empty."""
    inter, union = shared_and_union(a, b)
    return F.when(union == 0, F.lit(0.0)).otherwise(inter.cast("double") / union)


def passes(a: Column, b: Column, pct: int) -> Column:
    """similarity >= pct/100, decided in integers."""
    inter, union = shared_and_union(a, b)
    return (union > 0) & (inter * F.lit(100) >= union * F.lit(pct))
