"""Zero-based code-to-label lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

# Province names of the payment feed, by province id 0 to 6.
PROVINCES = ("北京", "上海", "杭州", "深圳", "江西", "重庆", "西藏")


def code_to_label(code: Column | str, labels: Sequence[str] = PROVINCES, strict: bool = False) -> Column:
    """Label at zero-based position ``code``.

    Lenient mode gives null for a null or out-of-range code; strict mode fails
    the query on such a code.  The labels are a literal array, so the lookup
    stays inside generated code and needs no join.
    """
    c = F.col(code) if isinstance(code, str) else code
    arr = F.array(*[F.lit(x) for x in labels])
    known = c.isNotNull() & (c >= 0) & (c < len(labels))
    label = F.when(known, F.get(arr, c.cast("int")))
    if strict:
        return F.when(known, label).otherwise(
            F.raise_error(F.concat(F.lit("unknown code: "), F.coalesce(c.cast("string"), F.lit("null")))))
    return label


def platform_label(code: Column | str) -> Column:
    """Payment platform: 0 is mobile, 1 is pc, anything else other."""
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c == 0, "mobile").when(c == 1, "pc").otherwise("other")
