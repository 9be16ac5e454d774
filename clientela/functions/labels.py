"""Segment and recommendation lookups of the code model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientela.schema import DEFAULT_SEGMENT, RECOMMENDATIONS, SEGMENT_CODES


def segment_of(code: Column | str, rules: dict | None = None,
               default: str = DEFAULT_SEGMENT) -> Column:
    """Map a 3-digit RFM code to its named segment (null code -> default)."""
    value = F.col(code) if isinstance(code, str) else code
    rules = SEGMENT_CODES if rules is None else rules
    expr = None
    for name, codes in rules.items():
        cond = value.isin(list(codes))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def recommendation_of(segment: Column | str, texts: dict | None = None) -> Column:
    """The marketing action text of a segment (null for an unknown segment)."""
    value = F.col(segment) if isinstance(segment, str) else segment
    texts = RECOMMENDATIONS if texts is None else texts
    pairs = []
    for name, text in texts.items():
        pairs += [F.lit(name), F.lit(text)]
    return F.try_element_at(F.create_map(*pairs), value)
