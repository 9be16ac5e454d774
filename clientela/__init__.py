"""clientela: customer-value and retail-sales analytics on Apache Spark.

From a table of retail transaction lines the library computes recency,
frequency and monetary (RFM) metrics, quintile scores, customer segments and
recommendations; sales by store, hour, date, category and segment;
distributions, correlations and Ward customer clusters; campaign tables ready
to export; data-quality reports; and streaming aggregates over a till event
feed.  Every operator is a plain function from DataFrame(s) to DataFrame that
Spark plans, partitions and shuffles.
"""

__version__ = "0.1.0"
