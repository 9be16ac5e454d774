"""Cross-check SQL (DuckDB dialect) for results that plain SQL can state.

Each constant computes one job's result over views named after the landed
tables (``txn_lines``, ``pos_receipts``, ``playbook_offers``).  They restate
the landing rules, the additive and code models and the sales tables
independently of Spark and serve as cross-checks of the jobs.  Queries
whose result is not a fixed function of the input (approximations, Ward
trees) have none.
"""

from __future__ import annotations

#: Typed transactions, the default filter, and the customer tables of both models.
_BASE = r"""
WITH tx AS (
  SELECT line_key, source_file, loaded_at, order_id, customer_id,
    CASE
      WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}')
        OR regexp_full_match(d, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN TRY_CAST(d AS TIMESTAMP)
      WHEN regexp_full_match(d, '\d{1,2}/\d{1,2}/\d{4}')
        THEN TRY_CAST(try_strptime(d, '%m/%d/%Y') AS TIMESTAMP)
    END AS order_ts,
    CASE WHEN regexp_full_match(txn_time, '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
      THEN CAST(split_part(txn_time, ':', 1) AS INTEGER) END AS hour,
    store, category,
    CASE WHEN NOT isnan(sales) THEN CAST(sales AS DECIMAL(18,4)) END AS sales,
    order_date, txn_time
  FROM (SELECT *, regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS d FROM txn_lines) l
),
ftx AS (SELECT * FROM tx WHERE hour BETWEEN 0 AND 23),
rfm_rows AS (
  SELECT customer_id,
    CAST(floor(date_diff('microsecond', max(order_ts), TIMESTAMP '2015-12-31 00:00:00')
               / 86400000000.0) AS INTEGER) AS recency,
    count(*) AS frequency,
    CAST(coalesce(sum(sales), 0) AS DECIMAL(28,4)) AS monetary
  FROM ftx WHERE customer_id IS NOT NULL GROUP BY customer_id
),
add_edges AS (
  SELECT quantile_cont(CAST(recency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS qr,
         quantile_cont(CAST(frequency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS qf,
         quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS qm
  FROM rfm_rows
),
additive AS (
  SELECT customer_id, recency, frequency, monetary, r, f, m, r + f + m AS rfm_score
  FROM (
    SELECT c.*,
      CASE WHEN recency IS NULL THEN NULL WHEN recency <= qr[1] THEN 5 WHEN recency <= qr[2] THEN 4
           WHEN recency <= qr[3] THEN 3 WHEN recency <= qr[4] THEN 2 ELSE 1 END AS r,
      CASE WHEN frequency <= qf[1] THEN 1 WHEN frequency <= qf[2] THEN 2
           WHEN frequency <= qf[3] THEN 3 WHEN frequency <= qf[4] THEN 4 ELSE 5 END AS f,
      CASE WHEN monetary <= qm[1] THEN 1 WHEN monetary <= qm[2] THEN 2
           WHEN monetary <= qm[3] THEN 3 WHEN monetary <= qm[4] THEN 4 ELSE 5 END AS m
    FROM rfm_rows c, add_edges
  ) s
),
rfm_orders AS (
  SELECT customer_id,
    CAST(floor(date_diff('microsecond', max(order_ts), TIMESTAMP '2015-12-31 00:00:00')
               / 86400000000.0) AS INTEGER) AS recency,
    count(DISTINCT order_id) AS frequency,
    CAST(coalesce(sum(sales), 0) AS DECIMAL(28,4)) AS monetary
  FROM tx WHERE customer_id IS NOT NULL GROUP BY customer_id
),
code_edges AS (
  SELECT quantile_cont(CAST(recency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS qr,
         quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS qm,
         count(*) AS n
  FROM rfm_orders
),
code AS (
  SELECT customer_id, recency, frequency, monetary, r, f, m,
    CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS rfm_code
  FROM (
    SELECT o.*,
      CASE WHEN recency IS NULL THEN NULL WHEN recency <= qr[1] THEN 5 WHEN recency <= qr[2] THEN 4
           WHEN recency <= qr[3] THEN 3 WHEN recency <= qr[4] THEN 2 ELSE 1 END AS r,
      CAST(greatest(1, (5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) + n - 2)
                       // (n - 1)) AS INTEGER) AS f,
      CASE WHEN monetary <= qm[1] THEN 1 WHEN monetary <= qm[2] THEN 2
           WHEN monetary <= qm[3] THEN 3 WHEN monetary <= qm[4] THEN 4 ELSE 5 END AS m
    FROM rfm_orders o, code_edges
  ) s
),
segmented AS (
  SELECT *,
    CASE WHEN rfm_code IN ('555', '554', '545', '544') THEN 'Champions'
         WHEN rfm_code IN ('543', '444', '433') THEN 'Leales'
         WHEN rfm_code IN ('111', '112', '121') THEN 'En riesgo'
         ELSE 'Potenciales' END AS segment
  FROM code
),
recommended AS (
  SELECT *,
    CASE segment
      WHEN 'Champions' THEN 'Ofrecer acceso exclusivo, preventas y programas de fidelización.'
      WHEN 'Leales' THEN 'Recompensar su fidelidad con descuentos o beneficios adicionales.'
      WHEN 'Potenciales' THEN 'Enviar campañas atractivas y descuentos iniciales.'
      WHEN 'En riesgo' THEN 'Lanzar ofertas agresivas y recordatorios personalizados.'
    END AS recommendation
  FROM segmented
),
store_sales AS (
  SELECT store, CAST(coalesce(sum(sales), 0) AS DECIMAL(28,4)) AS sales
  FROM ftx WHERE store IS NOT NULL GROUP BY store
),
hour_sales AS (
  SELECT hour, CAST(coalesce(sum(sales), 0) AS DECIMAL(28,4)) AS sales FROM ftx GROUP BY hour
),
hour_store_sales AS (
  SELECT hour, store, CAST(coalesce(sum(sales), 0) AS DECIMAL(28,4)) AS sales
  FROM ftx WHERE store IS NOT NULL GROUP BY hour, store
),
hierarchy AS (
  SELECT 'category' AS level, store, category, CAST(coalesce(sum(sales), 0) AS DECIMAL(28,4)) AS sales
  FROM ftx WHERE store IS NOT NULL GROUP BY store, category
  UNION ALL
  SELECT 'store', store, NULL, sales FROM store_sales
),
attached AS (
  SELECT t.line_key, t.customer_id, t.store, t.hour, t.sales, a.recency, a.frequency,
         a.monetary, a.r, a.f, a.m, a.rfm_score
  FROM ftx t JOIN additive a ON t.customer_id = a.customer_id
),
pairs AS (SELECT DISTINCT customer_id, store FROM ftx WHERE customer_id IS NOT NULL),
events AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS copy_no,
           count(*) OVER (PARTITION BY event_id) AS copies,
           CASE WHEN kind = 'void' THEN -amount ELSE amount END AS net
    FROM pos_receipts) e
  WHERE copy_no = 1
)
"""

_QUERIES = {
    "land_transactions": """
SELECT line_key, source_file, loaded_at, order_id, customer_id, order_ts, hour, store, category,
       sales FROM tx""",
    "parse_order_date": "SELECT line_key, order_date, order_ts FROM tx",
    "parse_hour": "SELECT line_key, txn_time, hour FROM tx",
    "list_stores": "SELECT DISTINCT store FROM tx",
    "filter_stores_hours": """
SELECT line_key, order_id, customer_id, order_ts, hour, store, category, sales FROM ftx""",
    "transaction_preview": """
SELECT CAST(row_number() OVER (ORDER BY line_key) AS INTEGER) AS rank, line_key, order_id,
       customer_id, order_ts, hour, store, category, sales
FROM tx ORDER BY line_key LIMIT 5""",
    "customer_stores": "SELECT customer_id, store FROM pairs",
    "rfm_by_rows": "SELECT * FROM rfm_rows",
    "rfm_by_orders": "SELECT * FROM rfm_orders",
    "quintile_edges": """
SELECT metric, p, edge FROM (
  SELECT 'recency' AS metric, unnest([0.2, 0.4, 0.6, 0.8]) AS p, unnest(qr) AS edge FROM add_edges
  UNION ALL
  SELECT 'frequency', unnest([0.2, 0.4, 0.6, 0.8]), unnest(qf) FROM add_edges
  UNION ALL
  SELECT 'monetary', unnest([0.2, 0.4, 0.6, 0.8]), unnest(qm) FROM add_edges) q""",
    "additive_scores": "SELECT * FROM additive",
    "additive_rfm_report": "SELECT * FROM additive",
    "select_metrics": "SELECT customer_id, recency, monetary FROM rfm_rows",
    "frequency_rank": """
SELECT customer_id, frequency, row_number() OVER (ORDER BY frequency, customer_id) AS rank
FROM rfm_orders""",
    "code_scores": "SELECT * FROM code",
    "rfm_segments": "SELECT customer_id, rfm_code, segment FROM segmented",
    "segment_recommendations": "SELECT customer_id, segment, recommendation FROM recommended",
    "code_rfm_segmentation": "SELECT * FROM recommended",
    "segment_sizes": "SELECT segment, count(*) AS customers FROM segmented GROUP BY segment",
    "segment_mean_monetary": """
SELECT segment, count(*) AS customers, avg(CAST(monetary AS DOUBLE)) AS mean_monetary
FROM segmented GROUP BY segment""",
    "ranked_segments": """
SELECT CAST(row_number() OVER (ORDER BY customers DESC, segment) AS INTEGER) AS rank, segment,
       customers
FROM (SELECT segment, count(*) AS customers FROM segmented GROUP BY segment) s""",
    "rfm_code_distribution": """
SELECT rfm_code, any_value(segment) AS segment, count(*) AS customers
FROM segmented GROUP BY rfm_code""",
    "rfm_score_distribution": """
SELECT rfm_score, count(*) AS customers, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM additive GROUP BY rfm_score""",
    "sales_by_store": "SELECT * FROM store_sales",
    "sales_by_hour": "SELECT * FROM hour_sales",
    "sales_by_hour_store": "SELECT * FROM hour_store_sales",
    "store_hour_profiles": """
SELECT h.store, CAST(s.position AS INTEGER) AS position, h.hour, h.sales
FROM hour_store_sales h
JOIN (SELECT store, row_number() OVER (ORDER BY store) AS position
      FROM (SELECT DISTINCT store FROM ftx WHERE store IS NOT NULL) d) s ON h.store = s.store
WHERE s.position <= 4""",
    "daily_sales_by_store": """
SELECT CAST(order_ts AS DATE) AS date, store, CAST(coalesce(sum(sales), 0) AS DECIMAL(28,4)) AS sales
FROM ftx WHERE order_ts IS NOT NULL AND store IS NOT NULL GROUP BY 1, 2""",
    "sales_hierarchy": "SELECT * FROM hierarchy",
    "sales_breakdown": "SELECT * FROM hierarchy",
    "store_sales_share": """
SELECT store, sales,
       CASE WHEN sum(sales) OVER () <> 0
            THEN 100.0 * CAST(sales AS DOUBLE) / CAST(sum(sales) OVER () AS DOUBLE) END AS share_pct
FROM store_sales""",
    "store_hour_sales_report": """
SELECT store, sales,
       CASE WHEN sum(sales) OVER () <> 0
            THEN 100.0 * CAST(sales AS DOUBLE) / CAST(sum(sales) OVER () AS DOUBLE) END AS share_pct
FROM store_sales""",
    "category_share_by_store": """
SELECT store, category, sales,
       CASE WHEN sum(sales) OVER (PARTITION BY store) <> 0
            THEN 100.0 * CAST(sales AS DOUBLE)
                 / CAST(sum(sales) OVER (PARTITION BY store) AS DOUBLE) END AS share_pct
FROM hierarchy WHERE level = 'category'""",
    "sales_density": """
SELECT g.hour, g.store, coalesce(c.sales, CAST(0 AS DECIMAL(28,4))) AS sales
FROM (SELECT h.hour, s.store
      FROM (SELECT DISTINCT store FROM ftx WHERE store IS NOT NULL) s,
           (SELECT unnest(range(min(hour), max(hour) + 1)) AS hour FROM ftx) h) g
LEFT JOIN hour_store_sales c ON c.hour = g.hour AND c.store = g.store""",
    "peak_hours": """
SELECT CAST(row_number() OVER (ORDER BY sales DESC, hour) AS INTEGER) AS rank, hour,
       CAST(hour AS VARCHAR) || ':00' AS hour_label, sales
FROM hour_sales ORDER BY sales DESC, hour LIMIT 3""",
    "valley_hours": """
SELECT CAST(row_number() OVER (ORDER BY sales, hour) AS INTEGER) AS rank, hour,
       CAST(hour AS VARCHAR) || ':00' AS hour_label, sales
FROM hour_sales ORDER BY sales, hour LIMIT 3""",
    "peak_valley_by_store": """
SELECT store, kind, CAST(rank AS INTEGER) AS rank, hour, sales FROM (
  SELECT store, 'peak' AS kind, row_number() OVER (PARTITION BY store ORDER BY sales DESC, hour)
         AS rank, hour, sales FROM hour_store_sales
  UNION ALL
  SELECT store, 'valley', row_number() OVER (PARTITION BY store ORDER BY sales, hour), hour, sales
  FROM hour_store_sales) x
WHERE rank <= 3""",
    "ranked_store_sales": """
SELECT CAST(row_number() OVER (ORDER BY sales DESC, store) AS INTEGER) AS rank, store, sales
FROM store_sales""",
    "attach_scores": "SELECT * FROM attached",
    "customer_store_scores": """
SELECT p.customer_id, p.store, a.recency, a.frequency, a.monetary, a.rfm_score
FROM pairs p JOIN additive a ON p.customer_id = a.customer_id""",
    "attach_segment": """
SELECT t.line_key, t.customer_id, t.store, t.hour, t.sales, s.segment
FROM tx t JOIN segmented s ON t.customer_id = s.customer_id""",
    "store_score_by_rows": """
SELECT store, avg(rfm_score) AS mean_score, count(rfm_score) AS rows
FROM attached WHERE store IS NOT NULL GROUP BY store""",
    "store_score_by_customers": """
SELECT p.store, avg(a.rfm_score) AS mean_score, count(a.rfm_score) AS customers
FROM pairs p JOIN additive a ON p.customer_id = a.customer_id
WHERE p.store IS NOT NULL GROUP BY p.store""",
    "competitive_map": """
SELECT a.store, CAST(sum(a.monetary) AS DOUBLE) AS monetary_sum, avg(a.rfm_score) AS mean_score,
       CAST(sum(a.monetary) AS DOUBLE) * 0.3 AS estimated_margin, s.sales
FROM attached a JOIN store_sales s ON a.store = s.store
GROUP BY a.store, s.sales""",
    "store_customer_overlap": """
SELECT a.store AS store_a, b.store AS store_b, count(DISTINCT a.customer_id) AS customers
FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND a.store < b.store
GROUP BY 1, 2""",
    "promotion_grid": """
SELECT store, CAST(h AS VARCHAR) || ':00' AS hour_label,
       'Promoción activa en ' || store || ' durante ' || CAST(h AS VARCHAR) || ':00' AS strategy
FROM (SELECT DISTINCT store FROM tx WHERE store IS NOT NULL) s, range(0, 24) t(h)""",
    "campaign_csv_export": """
SELECT store, CAST(h AS VARCHAR) || ':00' AS hour_label,
       'Promoción activa en ' || store || ' durante ' || CAST(h AS VARCHAR) || ':00' AS strategy
FROM (SELECT DISTINCT store FROM tx WHERE store IS NOT NULL) s, range(0, 24) t(h)""",
    "segment_playbook": """
SELECT segment, store, time_slot, offer, channel,
       '¡Hola ' || segment || '! ' || offer || '. Disponible en ' || store || '. ¡Aprovecha hoy!'
         AS message
FROM playbook_offers""",
    "metric_correlation": """
SELECT a.metric AS metric_a, b.metric AS metric_b,
       CASE WHEN a.metric = b.metric THEN CASE WHEN stddev_samp(a.v) > 0 THEN 1.0 END
            ELSE CASE WHEN stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0
                      THEN covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)) END
       END AS corr
FROM (SELECT customer_id, unnest(['recency', 'frequency', 'monetary']) AS metric,
             unnest([CAST(recency AS DOUBLE), CAST(frequency AS DOUBLE),
                     CAST(monetary AS DOUBLE)]) AS v FROM additive) a
JOIN (SELECT customer_id, unnest(['recency', 'frequency', 'monetary']) AS metric,
             unnest([CAST(recency AS DOUBLE), CAST(frequency AS DOUBLE),
                     CAST(monetary AS DOUBLE)]) AS v FROM additive) b
  ON a.customer_id = b.customer_id
WHERE a.v IS NOT NULL AND b.v IS NOT NULL
GROUP BY 1, 2""",
    "validate_transactions": """
SELECT issue, rows FROM (
  SELECT 'customer_missing' AS issue, count(*) FILTER (WHERE customer_id IS NULL) AS rows FROM tx
  UNION ALL SELECT 'order_missing', count(*) FILTER (WHERE order_id IS NULL) FROM tx
  UNION ALL SELECT 'date_missing', count(*) FILTER (WHERE order_date IS NULL
                                                    OR trim(regexp_replace(order_date, '\\s', '', 'g')) = '') FROM tx
  UNION ALL SELECT 'date_invalid', count(*) FILTER (WHERE order_date IS NOT NULL
                                                    AND trim(regexp_replace(order_date, '\\s', '', 'g')) <> ''
                                                    AND order_ts IS NULL) FROM tx
  UNION ALL SELECT 'time_missing', count(*) FILTER (WHERE txn_time IS NULL) FROM tx
  UNION ALL SELECT 'time_invalid', count(*) FILTER (WHERE txn_time IS NOT NULL AND hour IS NULL) FROM tx
  UNION ALL SELECT 'store_missing', count(*) FILTER (WHERE store IS NULL) FROM tx
  UNION ALL SELECT 'sales_missing', count(*) FILTER (WHERE sales IS NULL) FROM tx
  UNION ALL SELECT 'sales_negative', count(*) FILTER (WHERE sales < 0) FROM tx
  UNION ALL SELECT 'date_after_as_of', count(*) FILTER (WHERE order_ts > TIMESTAMP '2015-12-31') FROM tx
  UNION ALL SELECT 'repeated_line', coalesce(sum(n - 1), 0) FROM (
      SELECT count(*) AS n FROM txn_lines
      GROUP BY order_id, customer_id, order_date, txn_time, store, category, sales) g
) x""",
    "quarantine_bad_rows": """
SELECT line_key, source_file, reasons FROM (
  SELECT line_key, source_file, list_filter([
      CASE WHEN customer_id IS NULL THEN 'no_customer' END,
      CASE WHEN order_ts IS NULL THEN 'bad_date' END,
      CASE WHEN hour IS NULL THEN 'bad_time' END,
      CASE WHEN sales IS NULL THEN 'bad_sales' END], lambda x: x IS NOT NULL) AS reasons
  FROM tx) q
WHERE len(reasons) > 0""",
    "dedupe_reexported_lines": """
SELECT line_key, source_file, sheet_row, loaded_at, order_id, customer_id, order_date, txn_time,
       store, category, sales, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, customer_id, order_date, txn_time, store,
                                            category, sales ORDER BY loaded_at, line_key) AS k,
         count(*) OVER (PARTITION BY order_id, customer_id, order_date, txn_time, store, category,
                                     sales) AS copies
  FROM txn_lines) d
WHERE k = 1""",
    "rfm_per_store": """
SELECT store, customer_id, recency, frequency, monetary, r, f, m, r + f + m AS rfm_score FROM (
  SELECT c.*,
    CASE WHEN recency IS NULL THEN NULL WHEN recency <= e.qr[1] THEN 5 WHEN recency <= e.qr[2] THEN 4
         WHEN recency <= e.qr[3] THEN 3 WHEN recency <= e.qr[4] THEN 2 ELSE 1 END AS r,
    CASE WHEN frequency <= e.qf[1] THEN 1 WHEN frequency <= e.qf[2] THEN 2
         WHEN frequency <= e.qf[3] THEN 3 WHEN frequency <= e.qf[4] THEN 4 ELSE 5 END AS f,
    CASE WHEN monetary <= e.qm[1] THEN 1 WHEN monetary <= e.qm[2] THEN 2
         WHEN monetary <= e.qm[3] THEN 3 WHEN monetary <= e.qm[4] THEN 4 ELSE 5 END AS m
  FROM (SELECT store, customer_id,
          CAST(floor(date_diff('microsecond', max(order_ts), TIMESTAMP '2015-12-31 00:00:00')
                     / 86400000000.0) AS INTEGER) AS recency,
          count(*) AS frequency, CAST(coalesce(sum(sales), 0) AS DECIMAL(28,4)) AS monetary
        FROM ftx WHERE customer_id IS NOT NULL AND store IS NOT NULL GROUP BY store, customer_id) c
  JOIN (SELECT store,
          quantile_cont(CAST(recency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS qr,
          quantile_cont(CAST(frequency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS qf,
          quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS qm
        FROM (SELECT store, customer_id,
                CAST(floor(date_diff('microsecond', max(order_ts), TIMESTAMP '2015-12-31 00:00:00')
                           / 86400000000.0) AS INTEGER) AS recency,
                count(*) AS frequency, CAST(coalesce(sum(sales), 0) AS DECIMAL(28,4)) AS monetary
              FROM ftx WHERE customer_id IS NOT NULL AND store IS NOT NULL
              GROUP BY store, customer_id) x GROUP BY store) e
  ON c.store = e.store) s""",
    "incremental_rfm_upsert": """
SELECT customer_id, max(order_ts) AS last_order_ts, count(*) AS rows,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(28,4)) AS monetary, max(loaded_at) AS last_loaded_at
FROM tx WHERE customer_id IS NOT NULL GROUP BY customer_id""",
    "stream_land_transactions": """
SELECT line_key, source_file, loaded_at, order_id, customer_id, order_ts, hour, store, category,
       sales FROM tx""",
    "stream_rfm_aggregates": """
SELECT customer_id, max(event_ts) FILTER (WHERE kind = 'sale') AS last_sale_ts,
       count(*) FILTER (WHERE kind = 'sale') AS sales, count(*) FILTER (WHERE kind = 'void') AS voids,
       CAST(sum(net) AS DECIMAL(28,2)) AS net_amount
FROM events WHERE customer_id IS NOT NULL GROUP BY customer_id""",
    "stream_hourly_store_sales": """
SELECT store, CAST(hour(event_ts AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS events,
       CAST(sum(net) AS DECIMAL(28,2)) AS net_amount
FROM events GROUP BY 1, 2""",
    "stream_net_sales_by_store": """
SELECT store, count(*) AS events,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'sale'), 0) AS DECIMAL(28,2)) AS sales,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'refund'), 0) AS DECIMAL(28,2)) AS refunds,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'void'), 0) AS DECIMAL(28,2)) AS voids,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'sale'), 0)
            + coalesce(sum(amount) FILTER (WHERE kind = 'refund'), 0)
            - coalesce(sum(amount) FILTER (WHERE kind = 'void'), 0) AS DECIMAL(28,2)) AS net
FROM events GROUP BY store""",
    "stream_late_arrivals": """
SELECT store, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS late_events,
       max(epoch_us(received_at) - epoch_us(event_ts)) / 1e6 AS max_delay_s
FROM events WHERE epoch_us(received_at) - epoch_us(event_ts) > 3600000000
GROUP BY 1, 2""",
    "rfm_csv_export": """
SELECT CAST(customer_id AS VARCHAR) AS customer_id, CAST(recency AS VARCHAR) AS recency,
       CAST(frequency AS VARCHAR) AS frequency, CAST(monetary AS VARCHAR) AS monetary,
       CAST(r AS VARCHAR) AS r, CAST(f AS VARCHAR) AS f, CAST(m AS VARCHAR) AS m,
       CAST(rfm_score AS VARCHAR) AS rfm_score
FROM additive""",
    "stream_dedupe_receipts": """
SELECT event_id, receipt_no, terminal_id, store, customer_id, category, kind, ref_event_id, amount,
       event_ts, received_at, copies FROM events""",
    "category_affinity": """
, held AS (SELECT DISTINCT order_id, category FROM tx WHERE order_id IS NOT NULL AND category IS NOT NULL),
single AS (SELECT category, count(*) AS n FROM held GROUP BY category),
together AS (SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.category < b.category GROUP BY ALL)
SELECT category_a, category_b, orders, a.n AS orders_a, b.n AS orders_b,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM together JOIN single a ON a.category = category_a JOIN single b ON b.category = category_b""",
    "cohort_retention": """
, months AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS month FROM tx
             WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM months)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_offset, count(*) AS customers,
       any_value(size) AS cohort_size, 100.0::DOUBLE * count(*) / any_value(size) AS retention_pct
FROM cohorts JOIN (SELECT cohort, count(DISTINCT customer_id) AS size FROM cohorts GROUP BY cohort) USING (cohort)
GROUP BY cohort, month""",
    "overdue_customers": """
, days AS (SELECT DISTINCT customer_id, CAST(order_ts AS DATE) AS day FROM tx
           WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM days)
SELECT customer_id, count(*) AS purchase_days, max(day) AS last_date,
       CAST(DATE '2015-12-31' - max(day) AS INTEGER) AS days_away,
       CAST(quantile_cont(gap, 0.5) AS DOUBLE) AS usual_gap, CAST(max(gap) AS INTEGER) AS longest_gap
FROM gaps GROUP BY customer_id HAVING DATE '2015-12-31' - max(day) > max(gap)""",
    "sales_restatements": """
, months AS (SELECT CAST(date_trunc('month', order_ts) AS DATE) AS sales_month,
                    CAST(date_trunc('month', loaded_at) AS DATE) AS load_month, count(*) AS "rows",
                    CAST(coalesce(sum(sales), 0) AS DECIMAL(28,4)) AS sales
             FROM tx WHERE order_ts IS NOT NULL GROUP BY ALL)
SELECT *, sum(sales) OVER so_far AS known_sales,
       100.0::DOUBLE * sum("rows") OVER so_far / sum("rows") OVER (PARTITION BY sales_month) AS complete_pct
FROM months WINDOW so_far AS (PARTITION BY sales_month ORDER BY load_month)""",
    "reconcile_sheets_with_tills": """
, sides AS (
  SELECT store, CAST(order_ts AS DATE) AS date, 1 AS s, 0 AS t, coalesce(sales, 0) AS sheet, 0.00 AS till FROM tx
  UNION ALL
  SELECT store, CAST(event_ts AS DATE), 0, 1, 0, CASE WHEN kind = 'void' THEN -amount ELSE amount END FROM events)
SELECT lower(trim(nfc_normalize(store), E' \t\n\r\u00a0')) AS store, date, CAST(sum(s) AS BIGINT) AS sheet_rows,
       CAST(sum(t) AS BIGINT) AS till_events, sum(sheet) AS sheet_sales, sum(till) AS till_sales,
       sum(sheet) - sum(till) AS difference
FROM sides GROUP BY 1, 2""",
    "customer_profiles": """
, held AS (SELECT DISTINCT customer_id, order_id, unnest([{'k': 's', 'n': NULL, 't': store},
             {'k': 'h', 'n': hour, 't': NULL}, {'k': 'c', 'n': NULL, 't': category}]) AS v
           FROM tx WHERE customer_id IS NOT NULL AND order_id IS NOT NULL),
ranked AS (SELECT customer_id, v, row_number() OVER (PARTITION BY customer_id, v.k ORDER BY count(*) DESC, v.n, v.t) AS k
           FROM held WHERE v.n IS NOT NULL OR v.t IS NOT NULL GROUP BY customer_id, v),
usual AS (SELECT customer_id, max(v.t) FILTER (v.k = 's') AS usual_store, max(v.n) FILTER (v.k = 'h') AS usual_hour,
                 max(v.t) FILTER (v.k = 'c') AS usual_category FROM ranked WHERE k = 1 GROUP BY customer_id)
SELECT customer_id, first_date, last_date, orders, spend, segment, usual_store, usual_hour, usual_category
FROM (SELECT customer_id, CAST(min(order_ts) AS DATE) AS first_date, CAST(max(order_ts) AS DATE) AS last_date,
             count(DISTINCT order_id) AS orders, coalesce(sum(sales), 0) AS spend
      FROM tx WHERE customer_id IS NOT NULL GROUP BY customer_id)
LEFT JOIN segmented USING (customer_id) LEFT JOIN usual USING (customer_id)""",
}


def check_queries() -> dict[str, str]:
    """Name -> complete DuckDB statement."""
    return {name: _BASE + body for name, body in _QUERIES.items()}
