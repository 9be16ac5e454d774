"""Column expressions used inside the operators (all JVM-side built-ins)."""

from clientela.functions.parsing import hour_from_text, order_ts_from_text, sales_amount
from clientela.functions.dates import as_of_literal, days_since, hour_label
from clientela.functions.labels import recommendation_of, segment_of

__all__ = [
    "hour_from_text", "order_ts_from_text", "sales_amount",
    "as_of_literal", "days_since", "hour_label",
    "recommendation_of", "segment_of",
]
