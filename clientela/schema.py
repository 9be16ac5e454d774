"""Column names, types and fixed values shared by the operators."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

#: Default as-of instant of the additive model (recency is measured from it).
DEFAULT_AS_OF = _dt.datetime(2015, 12, 31, 0, 0, 0)

#: Monetary amounts are summed exactly as decimals.
SALES_TYPE = T.DecimalType(18, 4)
MONEY_SUM_TYPE = T.DecimalType(28, 4)

#: The three RFM metrics, in their usual order.
METRICS = ("recency", "frequency", "monetary")

#: Quintile probabilities of the additive and code models.
QUINTILE_PROBS = (0.2, 0.4, 0.6, 0.8)

#: Column headers of the "Transaction Data" sheet and our names for them.
SHEET_NAME = "Transaction Data"
SHEET_COLUMNS = {
    "Order ID": "order_id",
    "Customer ID": "customer_id",
    "Order Date": "order_date",
    "Hr transacc": "txn_time",
    "Establecimiento": "store",
    "Categoria": "category",
    "Sales": "sales",
}

#: The typed transaction table (tx) that every analytic job reads.
TX_SCHEMA = T.StructType([
    T.StructField("line_key", T.LongType(), False),
    T.StructField("source_file", T.StringType(), True),
    T.StructField("loaded_at", T.TimestampType(), True),
    T.StructField("order_id", T.StringType(), True),
    T.StructField("customer_id", T.StringType(), True),
    T.StructField("order_ts", T.TimestampNTZType(), True),
    T.StructField("hour", T.IntegerType(), True),
    T.StructField("store", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("sales", SALES_TYPE, True),
])

TX_COLUMNS = [f.name for f in TX_SCHEMA.fields]

#: Code-model segments: the 3-digit codes named explicitly; all others,
#: and a missing code, are "Potenciales".
SEGMENT_CODES = {
    "Champions": ("555", "554", "545", "544"),
    "Leales": ("543", "444", "433"),
    "En riesgo": ("111", "112", "121"),
}
DEFAULT_SEGMENT = "Potenciales"
SEGMENTS = ("Champions", "Leales", "Potenciales", "En riesgo")

#: One marketing action per segment.
RECOMMENDATIONS = {
    "Champions": "Ofrecer acceso exclusivo, preventas y programas de fidelización.",
    "Leales": "Recompensar su fidelidad con descuentos o beneficios adicionales.",
    "Potenciales": "Enviar campañas atractivas y descuentos iniciales.",
    "En riesgo": "Lanzar ofertas agresivas y recordatorios personalizados.",
}

#: Promotion-grid wording: store and hour label are filled in.
PROMOTION_TEMPLATE = "Promoción activa en {store} durante {hour_label}"

#: Campaign message wording: segment, offer and store are filled in.
PLAYBOOK_MESSAGE_TEMPLATE = "¡Hola {segment}! {offer}. Disponible en {store}. ¡Aprovecha hoy!"

#: Estimated margin rate of the competitive map.
MARGIN_RATE = 0.3

#: Landed sheet rows (``txn_lines``), as read from the landing zone.
TXN_LINES_SCHEMA = T.StructType([
    T.StructField("line_key", T.LongType(), True),
    T.StructField("source_file", T.StringType(), True),
    T.StructField("sheet_row", T.IntegerType(), True),
    T.StructField("loaded_at", T.TimestampType(), True),
    T.StructField("order_id", T.StringType(), True),
    T.StructField("customer_id", T.StringType(), True),
    T.StructField("order_date", T.StringType(), True),
    T.StructField("txn_time", T.StringType(), True),
    T.StructField("store", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("sales", T.DoubleType(), True),
])
