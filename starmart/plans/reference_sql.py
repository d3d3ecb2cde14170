"""Reference SQL (DuckDB dialect) stating what each query returns, used by the tests as an
independent check of the Spark jobs.

Every statement reads the nine staged tables as views under their own names and rebuilds what it
needs from them with plain SQL: the star (dimensions numbered by ``row_number``, the fact by joins
on natural keys) and then the aggregate.  Ratios are computed on exact integers and rounded once,
half away from zero, so that they can be compared value for value.
"""

from __future__ import annotations


def _units(x: str) -> str:
    """``x`` (integer or decimal with at most 6 decimals) times 10^6 as an exact HUGEINT."""
    return f"CAST(CAST({x} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"


def ratio(n: str, d: str, digits: int, factor: int = 1, typ: str | None = None) -> str:
    """``factor * n / d`` rounded half away from zero to ``digits``; NULL when d is 0 or NULL."""
    big_n = f"({_units(n)} * {factor * 10**digits})"
    big_d = _units(d)
    q = f"((2 * abs({big_n}) + abs({big_d})) // (2 * abs({big_d})))"
    signed = f"(sign({big_n}) * sign({big_d}) * {q})"
    scale = f"CAST({10.0 ** -digits:.{digits}f} AS DECIMAL({digits + 1},{digits}))" if digits else "1"
    value = f"CAST({signed} AS DECIMAL(38,0)) * {scale}"
    typ = typ or f"DECIMAL(38,{digits})"
    return f"(CASE WHEN {big_d} <> 0 THEN CAST({value} AS {typ}) END)"


# The star rebuilt from staging: payments per order, the five keyed dimensions and the fact.
STAR = """
WITH
pay_rows AS (
  SELECT order_id, payment_type, payment_sequential,
         CAST(NULLIF(payment_value, '') AS DECIMAL(28,10)) AS v,
         CAST(NULLIF(payment_installments, '') AS INTEGER) AS inst
  FROM order_payments),
pay AS (
  SELECT order_id,
         CAST(round(sum(v), 2) AS DECIMAL(20,2)) AS total_payment_value,
         CAST(sum(inst) AS BIGINT) AS total_installments
  FROM pay_rows GROUP BY order_id),
dom AS (
  SELECT order_id, payment_type AS dominant_payment_type FROM (
    SELECT order_id, payment_type,
           row_number() OVER (PARTITION BY order_id
             ORDER BY v DESC NULLS LAST, TRY_CAST(payment_sequential AS INTEGER) ASC NULLS LAST,
                      payment_type ASC NULLS LAST) AS rn
    FROM pay_rows) WHERE rn = 1),
payment_rollup AS (
  SELECT p.order_id, p.total_payment_value, p.total_installments, d.dominant_payment_type
  FROM pay p JOIN dom d ON p.order_id = d.order_id),
cust_pick AS (
  SELECT customer_unique_id, customer_city, customer_state, customer_zip_code_prefix,
         row_number() OVER (PARTITION BY customer_unique_id
           ORDER BY customer_id ASC NULLS LAST, customer_city ASC NULLS LAST,
                    customer_state ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST) AS rn
  FROM customers WHERE customer_unique_id <> ''),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_unique_id) AS INTEGER) AS customer_sk,
         customer_unique_id, customer_city, rpad(customer_state, 2, ' ') AS customer_state,
         customer_zip_code_prefix
  FROM cust_pick WHERE rn = 1),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY p.product_id) AS INTEGER) AS product_sk, p.product_id,
         NULLIF(p.product_category_name, '') AS product_category_pt,
         NULLIF(t.product_category_name_english, '') AS product_category_en,
         CAST(NULLIF(p.product_weight_g, '') AS INTEGER) AS product_weight_g,
         CAST(NULLIF(p.product_length_cm, '') AS INTEGER) AS product_length_cm,
         CAST(NULLIF(p.product_height_cm, '') AS INTEGER) AS product_height_cm,
         CAST(NULLIF(p.product_width_cm, '') AS INTEGER) AS product_width_cm,
         CAST(NULLIF(p.product_photos_qty, '') AS SMALLINT) AS product_photos_qty
  FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
  WHERE p.product_id <> ''),
dim_seller AS (
  SELECT CAST(row_number() OVER (ORDER BY seller_id) AS INTEGER) AS seller_sk, seller_id, seller_city,
         rpad(seller_state, 2, ' ') AS seller_state, seller_zip_code_prefix
  FROM sellers WHERE seller_id <> ''),
dim_order_status AS (
  SELECT CAST(row_number() OVER (ORDER BY order_status) AS INTEGER) AS order_status_sk, order_status
  FROM (SELECT DISTINCT order_status FROM order_headers WHERE order_status <> '')),
dim_payment_type AS (
  SELECT CAST(row_number() OVER (ORDER BY payment_type) AS INTEGER) AS payment_type_sk, payment_type
  FROM (SELECT DISTINCT payment_type FROM order_payments WHERE payment_type <> '')),
fact AS (
  SELECT i.order_id,
         CAST(NULLIF(i.order_item_id, '') AS SMALLINT) AS order_item_id,
         dc.customer_sk, dp.product_sk, ds.seller_sk,
         CAST(strftime(CAST(o.order_purchase_timestamp AS TIMESTAMP), '%Y%m%d') AS INTEGER) AS date_sk,
         CAST(CAST(o.order_purchase_timestamp AS TIMESTAMP) AS DATE) AS purchase_date,
         CAST(o.order_purchase_timestamp AS TIMESTAMP) AS purchased_at,
         dos.order_status_sk, dpt.payment_type_sk,
         CAST(i.price AS DECIMAL(10,2)) AS price,
         CAST(i.freight_value AS DECIMAL(10,2)) AS freight_value,
         CAST(p.total_payment_value AS DECIMAL(10,2)) AS payment_value,
         CAST(p.total_installments AS SMALLINT) AS payment_installments,
         CAST(CAST(i.price AS DECIMAL(10,2)) + CAST(i.freight_value AS DECIMAL(10,2)) AS DECIMAL(10,2)) AS total_value,
         o.order_status, p.dominant_payment_type, dpt.payment_type,
         c.customer_unique_id, i.product_id, i.seller_id,
         dc.customer_state, ds.seller_state, ds.seller_city,
         dp.product_category_pt, dp.product_category_en,
         dc.customer_zip_code_prefix, ds.seller_zip_code_prefix
  FROM order_items i
  JOIN order_headers o ON i.order_id = o.order_id
  JOIN customers c ON o.customer_id = c.customer_id
  LEFT JOIN payment_rollup p ON i.order_id = p.order_id
  JOIN dim_customer dc ON c.customer_unique_id = dc.customer_unique_id
  JOIN dim_product dp ON i.product_id = dp.product_id
  JOIN dim_seller ds ON i.seller_id = ds.seller_id
  JOIN dim_order_status dos ON o.order_status = dos.order_status
  LEFT JOIN dim_payment_type dpt ON p.dominant_payment_type = dpt.payment_type
  WHERE o.order_purchase_timestamp <> '' AND i.price <> '' AND i.freight_value <> ''),
delivered AS (SELECT * FROM fact WHERE order_status = 'delivered'),
categorized AS (
  SELECT *, coalesce(product_category_en, product_category_pt, 'unknown') AS category FROM delivered)
"""


def _star(select: str) -> str:
    return STAR + select


MONTHLY_REVENUE_YOY = _star(
    f"""
, m AS (
  SELECT year(purchase_date) AS y, month(purchase_date) AS mo, strftime(purchase_date, '%B') AS month_name,
         CAST(sum(price) AS DECIMAL(20,2)) AS revenue, count(*) AS items_sold,
         count(DISTINCT order_id) AS orders_count
  FROM delivered GROUP BY 1, 2, 3),
l AS (SELECT *, lag(revenue) OVER (PARTITION BY mo ORDER BY y) AS prev FROM m)
SELECT CAST(y AS SMALLINT) AS year, CAST(mo AS SMALLINT) AS month, month_name, revenue,
       CAST(items_sold AS BIGINT) AS items_sold, CAST(orders_count AS BIGINT) AS orders_count,
       CAST(prev AS DECIMAL(20,2)) AS prev_year_revenue,
       {ratio('revenue - prev', 'prev', 1, 100, 'DECIMAL(20,1)')} AS yoy_growth_pct
FROM l ORDER BY year, month
"""
)

SELLER_REVENUE = _star(
    """
SELECT seller_id, seller_state, seller_city, CAST(sum(price) AS DECIMAL(20,2)) AS total_revenue,
       CAST(count(*) AS BIGINT) AS items_sold, CAST(count(DISTINCT order_id) AS BIGINT) AS orders_count
FROM delivered GROUP BY seller_sk, seller_id, seller_state, seller_city
"""
)

TOP_SELLERS_PER_STATE = _star(
    """
, s AS (
  SELECT seller_state, seller_id, seller_city, CAST(sum(price) AS DECIMAL(20,2)) AS total_revenue,
         CAST(count(*) AS BIGINT) AS items_sold, CAST(count(DISTINCT order_id) AS BIGINT) AS orders_count
  FROM delivered WHERE seller_state IS NOT NULL GROUP BY seller_sk, seller_state, seller_id, seller_city),
r AS (SELECT *, row_number() OVER (PARTITION BY seller_state ORDER BY total_revenue DESC, seller_id) AS rk FROM s)
SELECT seller_state, CAST(rk AS INTEGER) AS rank_in_state, seller_id, seller_city, total_revenue, items_sold, orders_count
FROM r WHERE rk <= 3 ORDER BY seller_state, rank_in_state
"""
)

DIM_CUSTOMER = _star("SELECT * FROM dim_customer")
DIM_PRODUCT = _star("SELECT * FROM dim_product")
DIM_SELLER = _star("SELECT * FROM dim_seller")
DIM_ORDER_STATUS = _star("SELECT * FROM dim_order_status")
DIM_PAYMENT_TYPE = _star("SELECT * FROM dim_payment_type")
PAYMENT_ROLLUP = _star("SELECT * FROM payment_rollup")

FACT_ORDER_ITEMS = _star(
    """
SELECT CAST(row_number() OVER (ORDER BY date_sk, order_id, order_item_id NULLS LAST, customer_sk, product_sk, seller_sk,
              order_status_sk, payment_type_sk NULLS LAST, price, freight_value) AS BIGINT) AS order_item_fact_sk,
       order_id, order_item_id, customer_sk, product_sk, seller_sk, date_sk, order_status_sk, payment_type_sk,
       price, freight_value, payment_value, payment_installments, total_value
FROM fact
"""
)

LOAD_RECONCILIATION = _star(
    """
SELECT CAST((SELECT count(*) FROM order_items) AS BIGINT) AS staging_rows,
       CAST((SELECT count(*) FROM fact) AS BIGINT) AS warehouse_rows,
       CAST((SELECT count(*) FROM order_items) - (SELECT count(*) FROM fact) AS BIGINT) AS rows_filtered
"""
)

REVENUE_TREND_MONTHLY = _star(
    f"""
, m AS (
  SELECT year(purchase_date) AS y, month(purchase_date) AS mo, CAST(sum(price) AS DECIMAL(20,2)) AS revenue,
         count(DISTINCT order_id) AS orders_count
  FROM delivered GROUP BY 1, 2),
j AS (SELECT a.*, b.revenue AS prev FROM m a LEFT JOIN m b ON b.y * 12 + b.mo = a.y * 12 + a.mo - 1)
SELECT CAST(y AS SMALLINT) AS year, CAST(mo AS SMALLINT) AS month, revenue, CAST(orders_count AS BIGINT) AS orders_count,
       CAST(prev AS DECIMAL(20,2)) AS prev_month_revenue,
       {ratio('revenue - prev', 'prev', 1, 100, 'DECIMAL(20,1)')} AS mom_growth_pct
FROM j ORDER BY year, month
"""
)

REVENUE_TREND_YEARLY = _star(
    f"""
, m AS (
  SELECT year(purchase_date) AS y, CAST(sum(price) AS DECIMAL(20,2)) AS revenue, count(*) AS items_sold,
         count(DISTINCT order_id) AS orders_count
  FROM delivered GROUP BY 1),
j AS (SELECT a.*, b.revenue AS prev FROM m a LEFT JOIN m b ON b.y = a.y - 1)
SELECT CAST(y AS SMALLINT) AS year, revenue, CAST(items_sold AS BIGINT) AS items_sold,
       CAST(orders_count AS BIGINT) AS orders_count, CAST(prev AS DECIMAL(20,2)) AS prev_year_revenue,
       {ratio('revenue - prev', 'prev', 1, 100, 'DECIMAL(20,1)')} AS yoy_growth_pct
FROM j ORDER BY year
"""
)

TOP_SELLERS_OVERALL = _star(
    """
SELECT seller_id, seller_state, CAST(sum(price) AS DECIMAL(20,2)) AS revenue, CAST(count(*) AS BIGINT) AS items_sold,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders_count
FROM delivered GROUP BY seller_sk, seller_id, seller_state
ORDER BY revenue DESC, seller_id LIMIT 10
"""
)

TOP_CATEGORIES = _star(
    """
SELECT category, CAST(sum(price) AS DECIMAL(20,2)) AS revenue, CAST(count(*) AS BIGINT) AS items_sold,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders_count
FROM categorized GROUP BY category ORDER BY revenue DESC, category LIMIT 10
"""
)

CUSTOMERS_BY_STATE = _star(
    f"""
, o AS (SELECT order_id, sum(price) AS rev, max(customer_sk) AS customer_sk FROM delivered GROUP BY order_id),
s AS (
  SELECT c.customer_state, count(DISTINCT o.customer_sk) AS customers, count(DISTINCT o.order_id) AS orders_count,
         sum(o.rev) AS rev
  FROM o JOIN dim_customer c ON o.customer_sk = c.customer_sk GROUP BY c.customer_state)
SELECT customer_state, CAST(customers AS BIGINT) AS customers, CAST(orders_count AS BIGINT) AS orders_count,
       {ratio('rev', 'orders_count', 2, 1, 'DECIMAL(20,2)')} AS avg_order_value
FROM s
"""
)

CUSTOMER_ORDER_FREQUENCY = _star(
    f"""
, c AS (SELECT customer_sk, count(DISTINCT order_id) AS orders, sum(price) AS rev FROM delivered GROUP BY customer_sk),
g AS (SELECT orders, count(*) AS customers, sum(rev) AS rev, sum(orders) AS total_orders FROM c GROUP BY orders)
SELECT CAST(orders AS BIGINT) AS orders_count, CAST(customers AS BIGINT) AS customers,
       {ratio('rev', 'total_orders', 2, 1, 'DECIMAL(20,2)')} AS avg_order_value
FROM g
"""
)

_PAYMENT_ORDERS = """
, po AS (
  SELECT order_id, coalesce(max(payment_type), 'unknown') AS payment_type, max(payment_value) AS payment_value,
         max(payment_installments) AS payment_installments
  FROM fact GROUP BY order_id)
"""

PAYMENT_METHOD_MIX = _star(
    _PAYMENT_ORDERS
    + f"""
, g AS (SELECT payment_type, count(*) AS orders_count, coalesce(sum(payment_value), 0) AS pv FROM po GROUP BY payment_type)
SELECT payment_type, CAST(orders_count AS BIGINT) AS orders_count, CAST(pv AS DECIMAL(20,2)) AS payment_value,
       {ratio('orders_count', '(SELECT count(*) FROM po)', 1, 100, 'DECIMAL(5,1)')} AS order_share_pct
FROM g
"""
)

INSTALLMENT_PATTERNS = _star(
    _PAYMENT_ORDERS
    + """
SELECT payment_type, CAST(payment_installments AS SMALLINT) AS payment_installments,
       CAST(count(*) AS BIGINT) AS orders_count, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(20,2)) AS payment_value
FROM po GROUP BY payment_type, payment_installments
"""
)

ORDER_STATUS_MIX = _star(
    f"""
, g AS (SELECT order_status, count(DISTINCT order_id) AS orders_count, count(*) AS items_sold FROM fact GROUP BY order_status)
SELECT order_status, CAST(orders_count AS BIGINT) AS orders_count, CAST(items_sold AS BIGINT) AS items_sold,
       {ratio('orders_count', '(SELECT count(DISTINCT order_id) FROM fact)', 1, 100, 'DECIMAL(5,1)')} AS order_share_pct
FROM g
"""
)

_DELIVERED_DATES = """
dd AS (
  SELECT order_id, customer_id,
         CAST(CAST(order_purchase_timestamp AS TIMESTAMP) AS DATE) AS purchase_date,
         CAST(CAST(order_delivered_customer_date AS TIMESTAMP) AS DATE) AS delivered_date,
         CAST(CAST(order_estimated_delivery_date AS TIMESTAMP) AS DATE) AS estimated_date
  FROM order_headers
  WHERE order_status = 'delivered' AND order_purchase_timestamp <> ''
    AND order_delivered_customer_date <> '' AND order_estimated_delivery_date <> '')
"""

DELIVERY_PERFORMANCE = (
    "WITH "
    + _DELIVERED_DATES
    + f"""
, g AS (
  SELECT year(purchase_date) AS y, month(purchase_date) AS mo, count(*) AS n,
         sum(date_diff('day', purchase_date, delivered_date)) AS days,
         count(*) FILTER (WHERE delivered_date <= estimated_date) AS on_time
  FROM dd GROUP BY 1, 2)
SELECT CAST(y AS INTEGER) AS year, CAST(mo AS INTEGER) AS month, CAST(n AS BIGINT) AS orders_count,
       {ratio('days', 'n', 2, 1, 'DECIMAL(10,2)')} AS avg_delivery_days,
       {ratio('on_time', 'n', 1, 100, 'DECIMAL(5,1)')} AS on_time_pct
FROM g
"""
)

SALES_BY_STATE = _star(
    """
SELECT customer_state, CAST(sum(price) AS DECIMAL(20,2)) AS revenue, CAST(sum(freight_value) AS DECIMAL(20,2)) AS freight_value,
       CAST(count(*) AS BIGINT) AS items_sold, CAST(count(DISTINCT order_id) AS BIGINT) AS orders_count
FROM delivered GROUP BY customer_state
"""
)

STATE_MAP_POINTS = _star(
    """
, s AS (SELECT customer_state, CAST(sum(price) AS DECIMAL(20,2)) AS revenue FROM delivered GROUP BY customer_state),
g AS (
  SELECT geolocation_state,
         CAST(round(avg(TRY_CAST(geolocation_lat AS DECIMAL(30,17))), 4) AS DOUBLE) AS lat,
         CAST(round(avg(TRY_CAST(geolocation_lng AS DECIMAL(30,17))), 4) AS DOUBLE) AS lng
  FROM geolocation GROUP BY geolocation_state)
SELECT s.customer_state, s.revenue, g.lat, g.lng
FROM s LEFT JOIN g ON rtrim(s.customer_state, ' ') = g.geolocation_state
"""
)

_DAYS = """
, dsum AS (SELECT purchase_date AS d, sum(price) AS revenue, count(DISTINCT order_id) AS orders_count FROM delivered GROUP BY 1),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM dsum),
days AS (SELECT CAST(gs AS DATE) AS d FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS t(gs)),
daily AS (
  SELECT days.d, coalesce(dsum.revenue, 0) AS revenue, coalesce(dsum.orders_count, 0) AS orders_count
  FROM days LEFT JOIN dsum ON days.d = dsum.d)
"""

DAILY_ORDERS_CALENDAR = _star(
    _DAYS
    + """
SELECT d AS date, strftime(d, '%A') AS day_name, CAST(orders_count AS BIGINT) AS orders_count,
       CAST(revenue AS DECIMAL(20,2)) AS revenue
FROM daily
"""
)

MOVING_AVERAGE_DAILY_REVENUE = _star(
    _DAYS
    + f"""
, w AS (
  SELECT d, revenue, sum(revenue) OVER (ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
         count(*) OVER (ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7
  FROM daily)
SELECT d AS date, CAST(revenue AS DECIMAL(20,2)) AS revenue, {ratio('s7', 'n7', 2, 1, 'DECIMAL(20,2)')} AS avg_7d
FROM w
"""
)

CUMULATIVE_REVENUE_BY_YEAR = _star(
    f"""
, m AS (SELECT year(purchase_date) AS y, month(purchase_date) AS mo, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
        FROM delivered GROUP BY 1, 2),
w AS (
  SELECT *, sum(revenue) OVER (PARTITION BY y ORDER BY mo ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd,
         sum(revenue) OVER (PARTITION BY y) AS total
  FROM m)
SELECT CAST(y AS SMALLINT) AS year, CAST(mo AS SMALLINT) AS month, revenue, CAST(ytd AS DECIMAL(20,2)) AS ytd_revenue,
       {ratio('ytd', 'total', 1, 100, 'DECIMAL(5,1)')} AS ytd_share_pct
FROM w
"""
)

WEEKDAY_HOUR_ORDERS = """
WITH t AS (SELECT CAST(order_purchase_timestamp AS TIMESTAMP) AS ts, order_status FROM order_headers
           WHERE order_purchase_timestamp <> '')
SELECT CAST(dayofweek(ts) AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS orders_count,
       CAST(count(*) FILTER (WHERE order_status = 'delivered') AS BIGINT) AS delivered_count
FROM t GROUP BY 1, 2
"""

CANCELLATION_RATE_MONTHLY = f"""
WITH t AS (SELECT CAST(order_purchase_timestamp AS TIMESTAMP) AS ts, order_status FROM order_headers
           WHERE order_purchase_timestamp <> ''),
g AS (SELECT year(ts) AS y, month(ts) AS mo, count(*) AS n,
             count(*) FILTER (WHERE order_status = 'canceled') AS canceled,
             count(*) FILTER (WHERE order_status = 'unavailable') AS unavailable
      FROM t GROUP BY 1, 2)
SELECT CAST(y AS INTEGER) AS year, CAST(mo AS INTEGER) AS month, CAST(n AS BIGINT) AS orders_count,
       CAST(canceled AS BIGINT) AS canceled, CAST(unavailable AS BIGINT) AS unavailable,
       {ratio('canceled + unavailable', 'n', 1, 100, 'DECIMAL(5,1)')} AS lost_pct
FROM g
"""

_CUSTOMER_MONTHS = """
, cm AS (SELECT customer_sk, date_trunc('month', purchase_date) AS m, sum(price) AS revenue FROM delivered GROUP BY 1, 2),
fm AS (SELECT customer_sk, min(m) AS first_m FROM cm GROUP BY 1),
cmf AS (SELECT cm.*, fm.first_m FROM cm JOIN fm ON cm.customer_sk = fm.customer_sk)
"""

MONTHLY_COHORT_RETENTION = _star(
    _CUSTOMER_MONTHS
    + f"""
, g AS (
  SELECT CAST(first_m AS DATE) AS cohort_month,
         CAST((year(m) - year(first_m)) * 12 + month(m) - month(first_m) AS INTEGER) AS months_since,
         count(*) AS active
  FROM cmf GROUP BY 1, 2),
sz AS (SELECT CAST(first_m AS DATE) AS cohort_month, count(*) AS size FROM fm GROUP BY 1)
SELECT g.cohort_month, g.months_since, CAST(sz.size AS BIGINT) AS cohort_size, CAST(g.active AS BIGINT) AS active_customers,
       {ratio('g.active', 'sz.size', 1, 100, 'DECIMAL(5,1)')} AS retention_pct
FROM g JOIN sz ON g.cohort_month = sz.cohort_month
"""
)

NEW_VS_RETURNING_CUSTOMERS_MONTHLY = _star(
    _CUSTOMER_MONTHS
    + """
SELECT CAST(year(m) AS SMALLINT) AS year, CAST(month(m) AS SMALLINT) AS month, CAST(count(*) AS BIGINT) AS active_customers,
       CAST(count(*) FILTER (WHERE m = first_m) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE m <> first_m) AS BIGINT) AS returning_customers,
       CAST(coalesce(sum(revenue) FILTER (WHERE m = first_m), 0) AS DECIMAL(20,2)) AS revenue_new
FROM cmf GROUP BY m
"""
)

CUSTOMER_LIFETIME_VALUE = _star(
    f"""
, g AS (
  SELECT customer_unique_id, count(DISTINCT order_id) AS orders_count, count(*) AS items_sold, sum(price) AS rev,
         sum(freight_value) AS fr, min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase
  FROM delivered GROUP BY customer_sk, customer_unique_id)
SELECT customer_unique_id, CAST(orders_count AS BIGINT) AS orders_count, CAST(items_sold AS BIGINT) AS items_sold,
       CAST(rev AS DECIMAL(20,2)) AS revenue, CAST(fr AS DECIMAL(20,2)) AS freight, first_purchase, last_purchase,
       {ratio('rev', 'orders_count', 2, 1, 'DECIMAL(20,2)')} AS avg_order_value,
       CAST(date_diff('day', first_purchase, last_purchase) AS INTEGER) AS active_days
FROM g
"""
)

BASKET_SIZE_DISTRIBUTION = _star(
    f"""
, o AS (SELECT order_id, count(*) AS lines, count(DISTINCT product_sk) AS products, sum(price) AS rev
        FROM delivered GROUP BY order_id),
g AS (SELECT lines, count(*) AS n, count(*) FILTER (WHERE products > 1) AS multi, sum(rev) AS rev FROM o GROUP BY lines)
SELECT CAST(lines AS BIGINT) AS basket_lines, CAST(n AS BIGINT) AS orders_count, CAST(multi AS BIGINT) AS multi_product_orders,
       {ratio('rev', 'n', 2, 1, 'DECIMAL(20,2)')} AS avg_order_value
FROM g
"""
)

FREIGHT_SHARE_BY_CATEGORY = _star(
    f"""
, g AS (SELECT category, count(*) AS items, sum(price) AS rev, sum(freight_value) AS fr FROM categorized GROUP BY category)
SELECT category, CAST(items AS BIGINT) AS items_sold, CAST(rev AS DECIMAL(20,2)) AS revenue, CAST(fr AS DECIMAL(20,2)) AS freight,
       {ratio('fr', 'rev + fr', 1, 100, 'DECIMAL(5,1)')} AS freight_share_pct,
       {ratio('fr', 'items', 2, 1, 'DECIMAL(20,2)')} AS avg_freight
FROM g
"""
)

TOP_PRODUCTS_PER_CATEGORY = _star(
    """
, p AS (
  SELECT category, product_id, CAST(sum(price) AS DECIMAL(20,2)) AS revenue, CAST(count(*) AS BIGINT) AS items_sold,
         CAST(count(DISTINCT order_id) AS BIGINT) AS orders_count
  FROM categorized GROUP BY product_sk, category, product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS rk FROM p)
SELECT category, CAST(rk AS INTEGER) AS rank_in_category, product_id, revenue, items_sold, orders_count
FROM r WHERE rk <= 3
"""
)

CATEGORY_MONTHLY_REVENUE = _star(
    f"""
, g AS (SELECT category, year(purchase_date) AS y, month(purchase_date) AS mo, count(*) AS items,
              sum(price) AS rev, count(DISTINCT order_id) AS orders
      FROM categorized GROUP BY 1, 2, 3),
s AS (SELECT *, sum(rev) OVER (PARTITION BY y, mo) AS month_rev FROM g)
SELECT category, CAST(y AS SMALLINT) AS year, CAST(mo AS SMALLINT) AS month, CAST(items AS BIGINT) AS items_sold,
       CAST(rev AS DECIMAL(20,2)) AS revenue, CAST(orders AS BIGINT) AS orders_count,
       {ratio('rev', 'month_rev', 1, 100, 'DECIMAL(5,1)')} AS month_share_pct
FROM s
"""
)

REVIEW_COMMENT_RATE_BY_SCORE = f"""
WITH r AS (SELECT DISTINCT * FROM order_reviews WHERE review_score IN ('1', '2', '3', '4', '5')),
g AS (
  SELECT CAST(review_score AS INTEGER) AS score, count(*) AS n,
         count(*) FILTER (WHERE trim(review_comment_title, ' ' || chr(9) || chr(10) || chr(13)) <> '') AS t,
         count(*) FILTER (WHERE trim(review_comment_message, ' ' || chr(9) || chr(10) || chr(13)) <> '') AS m
  FROM r GROUP BY 1)
SELECT CAST(score AS INTEGER) AS review_score, CAST(n AS BIGINT) AS reviews, CAST(t AS BIGINT) AS with_title,
       CAST(m AS BIGINT) AS with_message, {ratio('m', 'n', 1, 100, 'DECIMAL(5,1)')} AS message_pct
FROM g
"""

FREIGHT_BY_WEIGHT_BAND = _star(
    f"""
, w AS (
  SELECT d.price, d.freight_value,
         CASE WHEN dp.product_weight_g IS NULL THEN 0 WHEN dp.product_weight_g < 500 THEN 1
              WHEN dp.product_weight_g < 1000 THEN 2 WHEN dp.product_weight_g < 5000 THEN 3
              WHEN dp.product_weight_g < 10000 THEN 4 ELSE 5 END AS band
  FROM delivered d JOIN dim_product dp ON d.product_sk = dp.product_sk),
g AS (SELECT band, count(*) AS items, sum(price) AS rev, sum(freight_value) AS fr FROM w GROUP BY band)
SELECT CAST(band AS SMALLINT) AS band,
       CASE band WHEN 0 THEN 'unknown' WHEN 1 THEN 'under 500' WHEN 2 THEN '500 to under 1000'
                 WHEN 3 THEN '1000 to under 5000' WHEN 4 THEN '5000 to under 10000' ELSE '10000 and over' END
         AS weight_band,
       CAST(items AS BIGINT) AS items_sold, CAST(fr AS DECIMAL(20,2)) AS freight,
       {ratio('fr', 'items', 2, 1, 'DECIMAL(20,2)')} AS avg_freight,
       {ratio('fr', 'rev + fr', 1, 100, 'DECIMAL(5,1)')} AS freight_share_pct
FROM g
"""
)

DAYS_TO_SECOND_PURCHASE = _star(
    f"""
, d AS (SELECT DISTINCT customer_unique_id AS p, purchase_date AS day FROM delivered),
f AS (SELECT p, min(day) AS first_day FROM d GROUP BY p),
s AS (SELECT f.p, f.first_day, min(d.day) AS second_day
      FROM f LEFT JOIN d ON d.p = f.p AND d.day > f.first_day GROUP BY f.p, f.first_day),
b AS (
  SELECT CASE WHEN second_day IS NULL THEN 0
              WHEN date_diff('day', first_day, second_day) <= 30 THEN 1
              WHEN date_diff('day', first_day, second_day) <= 90 THEN 2
              WHEN date_diff('day', first_day, second_day) <= 180 THEN 3
              WHEN date_diff('day', first_day, second_day) <= 365 THEN 4 ELSE 5 END AS band
  FROM s),
c AS (SELECT band, count(*) AS n FROM b GROUP BY band),
t AS (SELECT *, sum(n) OVER () AS total FROM c)
SELECT CAST(band AS SMALLINT) AS band,
       CASE band WHEN 0 THEN 'no second purchase' WHEN 1 THEN '1 to 30 days' WHEN 2 THEN '31 to 90 days'
                 WHEN 3 THEN '91 to 180 days' WHEN 4 THEN '181 to 365 days' ELSE 'over 365 days' END AS days_band,
       CAST(n AS BIGINT) AS persons, {ratio('n', 'total', 1, 100, 'DECIMAL(5,1)')} AS persons_pct
FROM t
"""
)

APPROVAL_TIME_BY_PAYMENT_TYPE = _star(
    f"""
, o AS (
  SELECT order_id,
         date_diff('second', CAST(order_purchase_timestamp AS TIMESTAMP), CAST(order_approved_at AS TIMESTAMP)) AS secs
  FROM order_headers WHERE order_purchase_timestamp <> '' AND order_approved_at <> ''),
t AS (
  SELECT coalesce(NULLIF(p.dominant_payment_type, ''), 'unknown') AS payment_type, o.secs
  FROM o LEFT JOIN payment_rollup p ON o.order_id = p.order_id),
g AS (SELECT payment_type, count(*) AS n, sum(secs) AS s, count(*) FILTER (WHERE secs <= 86400) AS w
      FROM t GROUP BY payment_type)
SELECT payment_type, CAST(n AS BIGINT) AS orders_count,
       {ratio('s', 'n * 3600', 2, 1, 'DECIMAL(20,2)')} AS avg_approval_hours,
       {ratio('w', 'n', 1, 100, 'DECIMAL(5,1)')} AS within_24h_pct
FROM g
"""
)

PRODUCT_ATTRIBUTE_GAPS = f"""
WITH p AS (
  SELECT coalesce(product_category_name, '') = '' AS no_cat,
         coalesce(product_weight_g, '') = '' AS no_weight,
         coalesce(TRY_CAST(NULLIF(product_weight_g, '') AS INTEGER) = 0, false) AS zero_weight,
         coalesce(product_length_cm, '') = '' OR coalesce(product_height_cm, '') = ''
           OR coalesce(product_width_cm, '') = '' AS no_size,
         coalesce(product_photos_qty, '') = '' AS no_photos
  FROM products),
r AS (
  SELECT 'category_missing' AS rule, count(*) AS n, count(*) FILTER (WHERE no_cat) AS v FROM p
  UNION ALL SELECT 'weight_missing', count(*), count(*) FILTER (WHERE no_weight) FROM p
  UNION ALL SELECT 'weight_zero', count(*), count(*) FILTER (WHERE zero_weight) FROM p
  UNION ALL SELECT 'size_missing', count(*), count(*) FILTER (WHERE no_size) FROM p
  UNION ALL SELECT 'photos_missing', count(*), count(*) FILTER (WHERE no_photos) FROM p)
SELECT rule, CAST(n AS BIGINT) AS products, CAST(v AS BIGINT) AS violations,
       {ratio('v', 'n', 1, 100, 'DECIMAL(5,1)')} AS violation_pct
FROM r
"""

ORDER_TIMELINE_ANOMALIES = f"""
WITH o AS (
  SELECT TRY_CAST(NULLIF(order_purchase_timestamp, '') AS TIMESTAMP) AS p,
         TRY_CAST(NULLIF(order_approved_at, '') AS TIMESTAMP) AS a,
         TRY_CAST(NULLIF(order_delivered_carrier_date, '') AS TIMESTAMP) AS c,
         TRY_CAST(NULLIF(order_delivered_customer_date, '') AS TIMESTAMP) AS d,
         order_status AS s
  FROM order_headers),
r AS (
  SELECT 'approved_before_purchase' AS rule, count(*) FILTER (WHERE p IS NOT NULL AND a IS NOT NULL) AS n,
         count(*) FILTER (WHERE a < p) AS v FROM o
  UNION ALL SELECT 'carrier_before_approval', count(*) FILTER (WHERE a IS NOT NULL AND c IS NOT NULL),
         count(*) FILTER (WHERE c < a) FROM o
  UNION ALL SELECT 'delivered_before_carrier', count(*) FILTER (WHERE c IS NOT NULL AND d IS NOT NULL),
         count(*) FILTER (WHERE d < c) FROM o
  UNION ALL SELECT 'delivered_before_purchase', count(*) FILTER (WHERE p IS NOT NULL AND d IS NOT NULL),
         count(*) FILTER (WHERE d < p) FROM o
  UNION ALL SELECT 'delivered_without_delivery_date', count(*) FILTER (WHERE s = 'delivered'),
         count(*) FILTER (WHERE s = 'delivered' AND d IS NULL) FROM o)
SELECT rule, CAST(n AS BIGINT) AS orders_checked, CAST(v AS BIGINT) AS violations,
       {ratio('v', 'n', 1, 100, 'DECIMAL(5,1)')} AS violation_pct
FROM r
"""

SELLER_MONTHLY_ACTIVITY = _star(
    """
, sm AS (SELECT DISTINCT seller_sk, date_trunc('month', purchase_date) AS m FROM delivered),
f AS (SELECT seller_sk, min(m) AS first_m FROM sm GROUP BY seller_sk),
j AS (SELECT sm.m, f.first_m FROM sm JOIN f ON sm.seller_sk = f.seller_sk)
SELECT CAST(year(m) AS SMALLINT) AS year, CAST(month(m) AS SMALLINT) AS month,
       CAST(count(*) AS BIGINT) AS active_sellers,
       CAST(count(*) FILTER (WHERE m = first_m) AS BIGINT) AS new_sellers,
       CAST(count(*) FILTER (WHERE m <> first_m) AS BIGINT) AS returning_sellers
FROM j GROUP BY m
"""
)

INSTALLMENTS_BY_ORDER_VALUE = _star(
    f"""
, o AS (SELECT order_id, sum(price) AS v, max(payment_installments) AS inst FROM fact GROUP BY order_id),
b AS (
  SELECT *, CASE WHEN v < 50 THEN 1 WHEN v < 100 THEN 2 WHEN v < 200 THEN 3 WHEN v < 500 THEN 4
                 WHEN v < 1000 THEN 5 ELSE 6 END AS band
  FROM o),
g AS (SELECT band, count(*) AS n, count(inst) AS k, sum(inst) AS s, count(*) FILTER (WHERE inst > 1) AS m
      FROM b GROUP BY band)
SELECT CAST(band AS SMALLINT) AS band,
       CASE band WHEN 1 THEN 'under 50' WHEN 2 THEN '50 to under 100' WHEN 3 THEN '100 to under 200'
                 WHEN 4 THEN '200 to under 500' WHEN 5 THEN '500 to under 1000' ELSE '1000 and over' END
         AS value_band,
       CAST(n AS BIGINT) AS orders_count, CAST(k AS BIGINT) AS orders_with_installments,
       {ratio('s', 'k', 2, 1, 'DECIMAL(10,2)')} AS avg_installments,
       {ratio('m', 'k', 1, 100, 'DECIMAL(5,1)')} AS multi_installment_pct
FROM g
"""
)

STATE_REVENUE_GROWTH_YEARLY = _star(
    f"""
, m AS (SELECT customer_state, year(purchase_date) AS y, sum(price) AS rev, count(DISTINCT order_id) AS orders
      FROM delivered GROUP BY 1, 2),
j AS (SELECT a.*, b.rev AS prev FROM m a
      LEFT JOIN m b ON b.customer_state IS NOT DISTINCT FROM a.customer_state AND b.y = a.y - 1)
SELECT customer_state, CAST(y AS SMALLINT) AS year, CAST(rev AS DECIMAL(20,2)) AS revenue,
       CAST(orders AS BIGINT) AS orders_count, CAST(prev AS DECIMAL(20,2)) AS prev_year_revenue,
       {ratio('rev - prev', 'prev', 1, 100, 'DECIMAL(20,1)')} AS yoy_growth_pct
FROM j
"""
)

BUSIEST_PURCHASE_DAYS = f"""
WITH d AS (
  SELECT CAST(TRY_CAST(order_purchase_timestamp AS TIMESTAMP) AS DATE) AS day, order_status
  FROM order_headers WHERE order_purchase_timestamp <> ''),
g AS (SELECT day, count(*) AS n, count(*) FILTER (WHERE order_status = 'delivered') AS dl,
             count(*) FILTER (WHERE order_status = 'canceled') AS c
      FROM d WHERE day IS NOT NULL GROUP BY day),
t AS (SELECT *, sum(n) OVER () AS total FROM g)
SELECT day AS date, CAST(n AS BIGINT) AS orders_count, CAST(dl AS BIGINT) AS delivered_count,
       CAST(c AS BIGINT) AS canceled_count, {ratio('n', 'total', 2, 100, 'DECIMAL(6,2)')} AS share_pct
FROM t ORDER BY n DESC, day LIMIT 10
"""

PHOTOS_VS_SALES = _star(
    f"""
, s AS (SELECT product_sk, sum(price) AS rev FROM delivered GROUP BY product_sk),
g AS (SELECT dp.product_photos_qty AS photos, count(*) AS n, count(s.rev) AS k, sum(s.rev) AS rev
      FROM dim_product dp LEFT JOIN s ON dp.product_sk = s.product_sk GROUP BY 1)
SELECT CAST(photos AS SMALLINT) AS product_photos_qty, CAST(n AS BIGINT) AS products, CAST(k AS BIGINT) AS products_sold,
       {ratio('k', 'n', 1, 100, 'DECIMAL(5,1)')} AS sold_pct, CAST(coalesce(rev, 0) AS DECIMAL(20,2)) AS revenue,
       {ratio('rev', 'k', 2, 1, 'DECIMAL(20,2)')} AS revenue_per_sold_product
FROM g
"""
)

CATEGORY_PRICE_BANDS = _star(
    f"""
, b AS (
  SELECT category, order_id, price,
         CASE WHEN price < 50 THEN 1 WHEN price < 100 THEN 2 WHEN price < 200 THEN 3
              WHEN price < 500 THEN 4 ELSE 5 END AS band
  FROM categorized),
g AS (SELECT category, band, count(*) AS items, sum(price) AS rev, count(DISTINCT order_id) AS orders
      FROM b GROUP BY category, band),
s AS (SELECT *, sum(rev) OVER (PARTITION BY category) AS cat_rev FROM g)
SELECT category, CAST(band AS SMALLINT) AS band,
       CASE band WHEN 1 THEN 'under 50' WHEN 2 THEN '50 to under 100' WHEN 3 THEN '100 to under 200'
                 WHEN 4 THEN '200 to under 500' ELSE '500 and over' END AS price_band,
       CAST(items AS BIGINT) AS items_sold, CAST(rev AS DECIMAL(20,2)) AS revenue,
       CAST(orders AS BIGINT) AS orders_count,
       {ratio('rev', 'cat_rev', 1, 100, 'DECIMAL(5,1)')} AS revenue_share_pct
FROM s
"""
)

_SCORED = """
, scored AS (
  SELECT order_id, CAST(review_score AS INTEGER) AS score
  FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_score IN ('1', '2', '3', '4', '5'))
"""

CATEGORY_REVIEW_SCORES = _star(
    _SCORED
    + f"""
, co AS (SELECT DISTINCT category, order_id FROM categorized),
oc AS (SELECT category, count(*) AS orders_count FROM co GROUP BY category),
rs AS (SELECT co.category, count(*) AS reviews, sum(s.score) AS total FROM co JOIN scored s ON co.order_id = s.order_id
       GROUP BY co.category)
SELECT oc.category, CAST(oc.orders_count AS BIGINT) AS orders_count, CAST(coalesce(rs.reviews, 0) AS BIGINT) AS reviews,
       {ratio('rs.total', 'rs.reviews', 2, 1, 'DECIMAL(10,2)')} AS avg_score
FROM oc LEFT JOIN rs ON oc.category = rs.category
"""
)

REVIEW_SCORE_BY_DELIVERY_DELAY = (
    "WITH x AS (SELECT 1)"
    + _SCORED
    + f"""
, od AS (
  SELECT order_id, CAST(date_diff('day', CAST(CAST(order_estimated_delivery_date AS TIMESTAMP) AS DATE),
                                   CAST(CAST(order_delivered_customer_date AS TIMESTAMP) AS DATE)) AS INTEGER) AS delay_days
  FROM order_headers
  WHERE order_status = 'delivered' AND order_delivered_customer_date <> '' AND order_estimated_delivery_date <> ''),
oc AS (SELECT delay_days, count(*) AS orders_count FROM od GROUP BY 1),
rs AS (SELECT od.delay_days, count(*) AS reviews, sum(s.score) AS total
       FROM (SELECT DISTINCT delay_days, order_id FROM od) od JOIN scored s ON od.order_id = s.order_id GROUP BY 1)
SELECT oc.delay_days, CAST(oc.orders_count AS BIGINT) AS orders_count, CAST(coalesce(rs.reviews, 0) AS BIGINT) AS reviews,
       {ratio('rs.total', 'rs.reviews', 2, 1, 'DECIMAL(10,2)')} AS avg_score
FROM oc LEFT JOIN rs ON oc.delay_days = rs.delay_days
"""
)

REVIEW_RESPONSE_TIMES = f"""
WITH r AS (
  SELECT CASE WHEN review_score IN ('1', '2', '3', '4', '5') THEN CAST(review_score AS INTEGER) END AS review_score,
         date_diff('second', CAST(review_creation_date AS TIMESTAMP), CAST(review_answer_timestamp AS TIMESTAMP)) AS secs,
         review_comment_message AS msg
  FROM (SELECT DISTINCT * FROM order_reviews)
  WHERE review_creation_date <> '' AND review_answer_timestamp <> ''),
g AS (
  SELECT review_score, count(*) AS n, sum(secs) AS secs, count(*) FILTER (WHERE secs <= 48 * 3600) AS within,
         count(*) FILTER (WHERE trim(msg, ' ' || chr(9) || chr(10) || chr(13)) <> '') AS with_message
  FROM r GROUP BY review_score)
SELECT review_score, CAST(n AS BIGINT) AS reviews, {ratio('secs', 'n * 3600', 2, 1, 'DECIMAL(20,2)')} AS avg_response_hours,
       CAST(within AS BIGINT) AS answered_within_48h, CAST(with_message AS BIGINT) AS with_message
FROM g
"""

SELLER_SCORECARD = _star(
    _SCORED
    + f"""
, sm AS (SELECT seller_id, CAST(sum(price) AS DECIMAL(20,2)) AS revenue, count(DISTINCT order_id) AS orders_count
         FROM delivered GROUP BY seller_sk, seller_id),
so AS (SELECT DISTINCT seller_id, order_id FROM delivered),
rs AS (SELECT so.seller_id, count(*) AS reviews, sum(s.score) AS total FROM so JOIN scored s ON so.order_id = s.order_id
       GROUP BY 1),
ot AS (
  SELECT so.seller_id, count(*) AS dated,
         count(*) FILTER (WHERE CAST(CAST(o.order_delivered_customer_date AS TIMESTAMP) AS DATE)
                               <= CAST(CAST(o.order_estimated_delivery_date AS TIMESTAMP) AS DATE)) AS on_time
  FROM so JOIN order_headers o ON so.order_id = o.order_id
  WHERE o.order_delivered_customer_date <> '' AND o.order_estimated_delivery_date <> '' GROUP BY 1)
SELECT sm.seller_id, sm.revenue, CAST(sm.orders_count AS BIGINT) AS orders_count,
       {ratio('rs.total', 'rs.reviews', 2, 1, 'DECIMAL(10,2)')} AS avg_review_score,
       {ratio('ot.on_time', 'ot.dated', 1, 100, 'DECIMAL(5,1)')} AS on_time_pct
FROM sm LEFT JOIN rs ON sm.seller_id = rs.seller_id LEFT JOIN ot ON sm.seller_id = ot.seller_id
"""
)

LATE_DELIVERY_BY_SELLER_STATE = _star(
    f"""
, so AS (SELECT DISTINCT seller_state, order_id FROM delivered),
d AS (
  SELECT so.seller_state, date_diff('day', CAST(CAST(o.order_estimated_delivery_date AS TIMESTAMP) AS DATE),
                                    CAST(CAST(o.order_delivered_customer_date AS TIMESTAMP) AS DATE)) AS late_days
  FROM so JOIN order_headers o ON so.order_id = o.order_id
  WHERE o.order_delivered_customer_date <> '' AND o.order_estimated_delivery_date <> ''),
g AS (SELECT seller_state, count(*) AS n, count(*) FILTER (WHERE late_days > 0) AS late,
             sum(late_days) FILTER (WHERE late_days > 0) AS late_sum FROM d GROUP BY seller_state)
SELECT seller_state, CAST(n AS BIGINT) AS orders_count, CAST(late AS BIGINT) AS late_orders,
       {ratio('late', 'n', 1, 100, 'DECIMAL(5,1)')} AS late_pct,
       {ratio('late_sum', 'late', 2, 1, 'DECIMAL(10,2)')} AS avg_days_late
FROM g
"""
)

SELLER_CUSTOMER_STATE_FLOWS = _star(
    """
SELECT seller_state, customer_state, CAST(count(*) AS BIGINT) AS items_sold,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders_count,
       CAST(sum(price) AS DECIMAL(20,2)) AS revenue, CAST(sum(freight_value) AS DECIMAL(20,2)) AS freight,
       coalesce(seller_state = customer_state, false) AS same_state
FROM delivered GROUP BY seller_state, customer_state
"""
)


def _zip(col: str) -> str:
    return f"CASE WHEN length(trim({col})) < 5 THEN lpad(trim({col}), 5, '0') ELSE trim({col}) END"


_CENTROIDS = f"""
g0 AS (
  SELECT {_zip('geolocation_zip_code_prefix')} AS zip_prefix,
         TRY_CAST(geolocation_lat AS DECIMAL(38,20)) AS lat, TRY_CAST(geolocation_lng AS DECIMAL(38,20)) AS lng,
         geolocation_state
  FROM geolocation),
g AS (SELECT * FROM g0 WHERE lat IS NOT NULL AND lng IS NOT NULL),
pts AS (SELECT zip_prefix, lat, lng, count(*) AS n FROM g GROUP BY 1, 2, 3),
cen AS (SELECT zip_prefix, sum(n) AS rows, count(*) AS points, CAST(avg(lat) AS DOUBLE) AS lat,
               CAST(avg(lng) AS DOUBLE) AS lng FROM pts GROUP BY 1),
st AS (SELECT zip_prefix, geolocation_state, row_number() OVER (PARTITION BY zip_prefix ORDER BY count(*) DESC,
              geolocation_state) AS rk FROM g GROUP BY 1, 2),
zip_centroids AS (
  SELECT cen.zip_prefix, CAST(cen.rows AS BIGINT) AS rows, CAST(cen.points AS BIGINT) AS points, cen.lat, cen.lng,
         st.geolocation_state AS state
  FROM cen JOIN st ON cen.zip_prefix = st.zip_prefix AND st.rk = 1)
"""

ZIP_CENTROIDS = "WITH " + _CENTROIDS + "SELECT * FROM zip_centroids"

CANONICAL_CITY_PER_ZIP = f"""
WITH g AS (SELECT {_zip('geolocation_zip_code_prefix')} AS zip_prefix, geolocation_city,
                  trim(regexp_replace(regexp_replace(lower(strip_accents(geolocation_city)), ' / .*$', ''), ' +', ' ', 'g')) AS city
           FROM geolocation),
c AS (SELECT zip_prefix, city, count(*) AS n FROM g GROUP BY 1, 2),
b AS (SELECT zip_prefix, city, n, row_number() OVER (PARTITION BY zip_prefix ORDER BY n DESC, city) AS rk FROM c),
s AS (SELECT zip_prefix, count(DISTINCT geolocation_city) AS spellings FROM g GROUP BY 1)
SELECT b.zip_prefix, b.city, CAST(b.n AS BIGINT) AS city_rows, CAST(s.spellings AS BIGINT) AS spellings
FROM b JOIN s ON b.zip_prefix = s.zip_prefix WHERE b.rk = 1
"""

SELLER_CUSTOMER_DISTANCE = _star(
    ", "
    + _CENTROIDS
    + f"""
, loc AS (
  SELECT d.seller_state, d.freight_value, s.lat AS slat, s.lng AS slng, c.lat AS clat, c.lng AS clng
  FROM delivered d
  JOIN zip_centroids s ON s.zip_prefix = {_zip('d.seller_zip_code_prefix')}
  JOIN zip_centroids c ON c.zip_prefix = {_zip('d.customer_zip_code_prefix')}),
km AS (
  SELECT seller_state, freight_value,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(clat - slat) / 2), 2)
             + cos(radians(slat)) * cos(radians(clat)) * pow(sin(radians(clng - slng) / 2), 2)))) AS km
  FROM loc)
SELECT seller_state, CAST(count(*) AS BIGINT) AS lines, avg(km) AS avg_distance_km, max(km) AS max_distance_km,
       CAST(avg(freight_value) AS DOUBLE) AS avg_freight
FROM km GROUP BY seller_state
"""
)

DUPLICATE_ITEM_LINES = """
WITH d AS (SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, count(*) AS n
           FROM order_items GROUP BY ALL)
SELECT order_id, order_item_id, CAST(sum(n) AS BIGINT) AS line_rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products
FROM d GROUP BY order_id, order_item_id HAVING sum(n) >= 2
"""

PAYMENT_ITEM_MISMATCH = """
WITH it AS (SELECT order_id, sum(coalesce(TRY_CAST(NULLIF(price, '') AS DECIMAL(28,10)), 0)
                               + coalesce(TRY_CAST(NULLIF(freight_value, '') AS DECIMAL(28,10)), 0)) AS t
            FROM order_items GROUP BY order_id),
pa AS (SELECT order_id, sum(TRY_CAST(NULLIF(payment_value, '') AS DECIMAL(28,10))) AS t FROM order_payments GROUP BY order_id),
o AS (SELECT order_id, min(order_status) AS order_status FROM order_headers GROUP BY order_id),
j AS (SELECT o.order_id, o.order_status, CAST(round(coalesce(it.t, 0), 2) AS DECIMAL(20,2)) AS items_total,
             CAST(round(coalesce(pa.t, 0), 2) AS DECIMAL(20,2)) AS paid_total
      FROM o LEFT JOIN it ON o.order_id = it.order_id LEFT JOIN pa ON o.order_id = pa.order_id)
SELECT order_id, order_status, items_total, paid_total, CAST(paid_total - items_total AS DECIMAL(21,2)) AS difference
FROM j WHERE items_total <> paid_total
"""

_LINKS = [
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
]

ORPHAN_REFERENCES = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{cc}->{p}.{pc}' AS link, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE {cc} IS NULL OR {cc} = '') AS BIGINT) AS blank_rows,
       CAST(count(*) FILTER (WHERE {cc} <> '' AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT {cc}) FILTER (WHERE {cc} <> '' AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS BIGINT) AS orphan_values
FROM {c}"""
    for c, cc, p, pc in _LINKS
)

REJECTED_ITEM_LINES = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp FROM order_headers),
c AS (SELECT DISTINCT customer_id, customer_unique_id FROM customers),
j AS (
  SELECT i.*, o.order_id AS o_id, c.customer_id AS c_id, c.customer_unique_id, o.order_status, o.order_purchase_timestamp,
         i.product_id IN (SELECT product_id FROM products WHERE product_id <> '') AS has_product,
         i.seller_id IN (SELECT seller_id FROM sellers WHERE seller_id <> '') AS has_seller
  FROM order_items i LEFT JOIN o ON i.order_id = o.order_id LEFT JOIN c ON o.customer_id = c.customer_id),
r AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
         CASE WHEN o_id IS NULL THEN 'unknown_order'
              WHEN c_id IS NULL THEN 'unknown_customer'
              WHEN customer_unique_id IS NULL OR customer_unique_id = '' THEN 'blank_person'
              WHEN NOT coalesce(has_product, false) THEN 'unknown_product'
              WHEN NOT coalesce(has_seller, false) THEN 'unknown_seller'
              WHEN order_status IS NULL OR order_status = '' THEN 'blank_status'
              WHEN order_purchase_timestamp IS NULL OR order_purchase_timestamp = '' THEN 'blank_purchase_time'
              WHEN price IS NULL OR price = '' THEN 'blank_price'
              WHEN freight_value IS NULL OR freight_value = '' THEN 'blank_freight' END AS reason
  FROM j)
SELECT * FROM r WHERE reason IS NOT NULL
"""

_STAGING_COLUMNS = {
    "customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"],
    "order_headers": [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    ],
    "order_items": ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"],
    "order_payments": ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"],
    "order_reviews": [
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp",
    ],
    "products": [
        "product_id", "product_category_name", "product_name_length", "product_description_length",
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    ],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "geolocation": [
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state",
    ],
    "category_translation": ["product_category_name", "product_category_name_english"],
}

STAGING_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE "{c}" IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE "{c}" = '') AS BIGINT) AS empty_count,
       CAST(count(*) FILTER (WHERE "{c}" <> '' AND regexp_matches("{c}", '^[ \\t\\r\\n]|[ \\t\\r\\n]$')) AS BIGINT) AS padded_count,
       CAST(count(DISTINCT "{c}") AS BIGINT) AS distinct_count,
       CAST(max(length("{c}")) AS INTEGER) AS max_length
FROM {t}"""
    for t, cols in _STAGING_COLUMNS.items()
    for c in cols
)

STAGED_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in _STAGING_COLUMNS
)

WAREHOUSE_ROW_COUNTS = _star(
    """
SELECT 'dim_date' AS table_name, CAST(1096 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_customer', CAST(count(*) AS BIGINT) FROM dim_customer
UNION ALL SELECT 'dim_product', CAST(count(*) AS BIGINT) FROM dim_product
UNION ALL SELECT 'dim_seller', CAST(count(*) AS BIGINT) FROM dim_seller
UNION ALL SELECT 'dim_order_status', CAST(count(*) AS BIGINT) FROM dim_order_status
UNION ALL SELECT 'dim_payment_type', CAST(count(*) AS BIGINT) FROM dim_payment_type
UNION ALL SELECT 'fact_order_items', CAST(count(*) AS BIGINT) FROM fact
"""
)


# Dense keys: each keyed table's key runs 1..n with n its row count.
SURROGATE_KEY_RANGES = _star(
    """
, k AS (
  SELECT 'dim_customer' AS table_name, 'customer_sk' AS key_column, count(*) AS n,
         min(customer_sk) AS lo, max(customer_sk) AS hi, count(DISTINCT customer_sk) AS d FROM dim_customer
  UNION ALL SELECT 'dim_product', 'product_sk', count(*), min(product_sk), max(product_sk),
         count(DISTINCT product_sk) FROM dim_product
  UNION ALL SELECT 'dim_seller', 'seller_sk', count(*), min(seller_sk), max(seller_sk),
         count(DISTINCT seller_sk) FROM dim_seller
  UNION ALL SELECT 'dim_order_status', 'order_status_sk', count(*), min(order_status_sk), max(order_status_sk),
         count(DISTINCT order_status_sk) FROM dim_order_status
  UNION ALL SELECT 'dim_payment_type', 'payment_type_sk', count(*), min(payment_type_sk), max(payment_type_sk),
         count(DISTINCT payment_type_sk) FROM dim_payment_type
  UNION ALL SELECT 'fact_order_items', 'order_item_fact_sk', count(*),
         CASE WHEN count(*) > 0 THEN 1 END, CASE WHEN count(*) > 0 THEN count(*) END, count(*) FROM fact)
SELECT table_name, key_column, CAST(n AS BIGINT) AS row_count, CAST(lo AS BIGINT) AS min_key,
       CAST(hi AS BIGINT) AS max_key, CAST(d AS BIGINT) AS distinct_keys
FROM k
"""
)

MONTHLY_REVENUE = _star(
    """
SELECT CAST(year(purchase_date) AS SMALLINT) AS year, CAST(month(purchase_date) AS SMALLINT) AS month,
       strftime(purchase_date, '%B') AS month_name, CAST(sum(price) AS DECIMAL(20,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS items_sold, CAST(count(DISTINCT order_id) AS BIGINT) AS orders_count
FROM delivered GROUP BY 1, 2, 3
"""
)

PREVIOUS_PERIOD_LAG = _star(
    """
, m AS (
  SELECT year(purchase_date) AS y, month(purchase_date) AS mo, CAST(sum(price) AS DECIMAL(20,2)) AS revenue,
         count(*) AS items_sold
  FROM delivered GROUP BY 1, 2)
SELECT CAST(y AS SMALLINT) AS year, CAST(mo AS SMALLINT) AS month, revenue, CAST(items_sold AS BIGINT) AS items_sold,
       CAST(lag(revenue) OVER (PARTITION BY mo ORDER BY y) AS DECIMAL(20,2)) AS prev_year_revenue,
       CAST(lag(items_sold) OVER (PARTITION BY mo ORDER BY y) AS BIGINT) AS prev_year_items
FROM m
"""
)

SELLER_RANK_IN_STATE = _star(
    """
, s AS (
  SELECT seller_state, seller_id, CAST(sum(price) AS DECIMAL(20,2)) AS total_revenue
  FROM delivered WHERE seller_state IS NOT NULL GROUP BY seller_sk, seller_state, seller_id)
SELECT seller_state, CAST(row_number() OVER (PARTITION BY seller_state ORDER BY total_revenue DESC, seller_id) AS INTEGER)
       AS rank_in_state, seller_id, total_revenue
FROM s
"""
)

ORDER_LINES = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value, c.customer_id,
       c.customer_unique_id, o.order_status, o.order_purchase_timestamp
FROM order_items i JOIN order_headers o ON i.order_id = o.order_id JOIN customers c ON o.customer_id = c.customer_id
"""


CARRIER_LEAD_TIME_BY_ROUTE = _star(
    f"""
, r AS (SELECT DISTINCT seller_state, customer_state, order_id FROM delivered),
d AS (
  SELECT order_id,
         date_diff('day', CAST(CAST(order_delivered_carrier_date AS TIMESTAMP) AS DATE),
                   CAST(CAST(order_delivered_customer_date AS TIMESTAMP) AS DATE)) AS carrier_days,
         date_diff('day', CAST(CAST(order_purchase_timestamp AS TIMESTAMP) AS DATE),
                   CAST(CAST(order_delivered_customer_date AS TIMESTAMP) AS DATE)) AS total_days
  FROM order_headers
  WHERE order_delivered_carrier_date <> '' AND order_delivered_customer_date <> ''
    AND order_purchase_timestamp <> ''),
g AS (SELECT r.seller_state, r.customer_state, count(*) AS n, sum(d.carrier_days) AS c, sum(d.total_days) AS t
      FROM r JOIN d ON r.order_id = d.order_id GROUP BY 1, 2)
SELECT seller_state, customer_state, CAST(n AS BIGINT) AS orders_count,
       {ratio('c', 'n', 2, 1, 'DECIMAL(10,2)')} AS avg_carrier_days,
       {ratio('t', 'n', 2, 1, 'DECIMAL(10,2)')} AS avg_total_days
FROM g
"""
)

SELLER_RATING_TREND_MONTHLY = _star(
    _SCORED
    + f"""
, p AS (SELECT DISTINCT seller_id, order_id, year(purchase_date) AS y, month(purchase_date) AS mo FROM delivered),
g AS (SELECT p.seller_id, p.y, p.mo, count(*) AS n, sum(s.score) AS total
      FROM p JOIN scored s ON p.order_id = s.order_id GROUP BY 1, 2, 3)
SELECT seller_id, CAST(y AS SMALLINT) AS year, CAST(mo AS SMALLINT) AS month, CAST(n AS BIGINT) AS reviews,
       {ratio('total', 'n', 2, 1, 'DECIMAL(10,2)')} AS avg_score
FROM g
"""
)

SHIPPING_LIMIT_COMPLIANCE = f"""
WITH i AS (SELECT order_id, seller_id, CAST(shipping_limit_date AS TIMESTAMP) AS limit_ts FROM order_items
           WHERE shipping_limit_date <> ''),
o AS (SELECT order_id, CAST(order_delivered_carrier_date AS TIMESTAMP) AS carrier_ts FROM order_headers
      WHERE order_status = 'delivered' AND order_delivered_carrier_date <> ''),
g AS (SELECT seller_id, count(*) AS n, count(*) FILTER (WHERE carrier_ts > limit_ts) AS late
      FROM i JOIN o ON i.order_id = o.order_id GROUP BY seller_id)
SELECT seller_id, CAST(n AS BIGINT) AS lines, CAST(late AS BIGINT) AS late_handoffs,
       {ratio('late', 'n', 1, 100, 'DECIMAL(5,1)')} AS late_handoff_pct
FROM g
"""

# Query name -> reference SQL.
CUSTOMER_RFM_SCORES = _star(
    """
, p AS (
  SELECT customer_unique_id, max(purchase_date) AS last_day, count(DISTINCT order_id) AS orders_count,
         sum(price) AS revenue
  FROM delivered GROUP BY customer_sk, customer_unique_id),
r AS (
  SELECT *, date_diff('day', last_day, (SELECT max(last_day) FROM p)) AS days, count(*) OVER () AS n,
         rank() OVER (ORDER BY last_day) - 1 AS w_recency,
         rank() OVER (ORDER BY orders_count) - 1 AS w_frequency,
         rank() OVER (ORDER BY revenue) - 1 AS w_monetary
  FROM p)
SELECT customer_unique_id, CAST(days AS INTEGER) AS recency_days, CAST(orders_count AS BIGINT) AS orders_count,
       CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(1 + 5 * w_recency // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * w_frequency // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * w_monetary // n AS INTEGER) AS monetary_score
FROM r
"""
)

CUSTOMER_ADDRESS_HISTORY = f"""
WITH j AS (
  SELECT c.customer_unique_id AS u, {_zip('c.customer_zip_code_prefix')} AS zip, c.customer_city AS city,
         c.customer_state AS state, o.order_id, CAST(o.order_purchase_timestamp AS TIMESTAMP) AS bought_at
  FROM customers c JOIN order_headers o ON c.customer_id = o.customer_id
  WHERE c.customer_unique_id <> '' AND o.order_purchase_timestamp <> ''),
k AS (SELECT *, row_number() OVER (PARTITION BY u ORDER BY bought_at, order_id, zip NULLS FIRST, city NULLS FIRST,
                                   state NULLS FIRST) AS i FROM j),
starts AS (
  SELECT b.*, row_number() OVER (PARTITION BY b.u ORDER BY b.i) AS period_no, lead(b.i) OVER (PARTITION BY b.u ORDER BY b.i) AS next_i,
         lead(b.bought_at) OVER (PARTITION BY b.u ORDER BY b.i) AS valid_to
  FROM k b LEFT JOIN k a ON a.u = b.u AND a.i = b.i - 1
  WHERE a.u IS NULL OR a.zip IS DISTINCT FROM b.zip)
SELECT s.u AS customer_unique_id, CAST(s.period_no AS INTEGER) AS period_no, s.zip AS zip_prefix,
       s.city AS customer_city, s.state AS customer_state, s.bought_at AS valid_from, s.valid_to,
       CAST(coalesce(s.next_i, (SELECT max(i) + 1 FROM k WHERE k.u = s.u)) - s.i AS BIGINT) AS orders_count
FROM starts s
"""

FACT_ADDRESS_AT_PURCHASE = _star(
    f"""
, h AS ({CUSTOMER_ADDRESS_HISTORY})
SELECT f.order_id, f.order_item_id, f.customer_unique_id, f.purchased_at, h.period_no, h.zip_prefix, h.customer_city,
       h.customer_state
FROM fact f LEFT JOIN h ON h.customer_unique_id = f.customer_unique_id AND h.valid_from <= f.purchased_at
                       AND (h.valid_to IS NULL OR f.purchased_at < h.valid_to)
"""
)

DAILY_OPEN_ORDERS = """
WITH o AS (
  SELECT coalesce(order_status, '') AS status,
         CAST(CAST(NULLIF(order_purchase_timestamp, '') AS TIMESTAMP) AS DATE) AS p,
         CAST(CAST(NULLIF(order_approved_at, '') AS TIMESTAMP) AS DATE) AS a,
         CAST(CAST(NULLIF(order_delivered_carrier_date, '') AS TIMESTAMP) AS DATE) AS c,
         CAST(CAST(NULLIF(order_delivered_customer_date, '') AS TIMESTAMP) AS DATE) AS d,
         CAST(CAST(NULLIF(order_estimated_delivery_date, '') AS TIMESTAMP) AS DATE) AS e
  FROM order_headers),
k AS (SELECT * FROM o WHERE p IS NOT NULL AND status NOT IN ('canceled', 'unavailable')
                        AND NOT (status = 'delivered' AND d IS NULL)),
days AS (SELECT CAST(g AS DATE) AS day FROM (SELECT min(p) AS lo, max(p) AS hi FROM k) s,
                generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS t(g)),
s AS (
  SELECT day, CASE WHEN d <= day THEN 'closed' WHEN c <= day THEN 'c' WHEN a <= day THEN 'a' ELSE 'p' END AS step, e
  FROM days LEFT JOIN k ON p <= day)
SELECT day, count(*) FILTER (WHERE step = 'p') AS awaiting_approval, count(*) FILTER (WHERE step = 'a') AS awaiting_carrier,
       count(*) FILTER (WHERE step = 'c') AS in_transit, count(*) FILTER (WHERE step <> 'closed' AND e < day) AS overdue
FROM s GROUP BY day
"""

PRODUCTS_BOUGHT_TOGETHER = _star(
    """
, b AS (SELECT DISTINCT order_id, product_id FROM delivered),
n AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
t AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS c
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT t.a AS product_a, t.b AS product_b, t.c AS orders_together, na.c AS orders_a, nb.c AS orders_b,
       CAST(t.c AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (na.c * nb.c) AS lift
FROM t JOIN n na ON na.product_id = t.a JOIN n nb ON nb.product_id = t.b
"""
)

REVIEW_WORDS_BY_SCORE = f"""
WITH r AS (SELECT row_number() OVER () AS id, * FROM (
             SELECT DISTINCT * FROM order_reviews WHERE review_score IN ('1', '2', '3', '4', '5'))),
w AS (SELECT DISTINCT id, CAST(review_score AS INTEGER) AS score,
             lower(unnest(regexp_extract_all(concat_ws(' ', review_comment_title, review_comment_message),
                                             '[\\p{{L}}\\p{{M}}]+'))) AS word
      FROM r),
g AS (SELECT word, count(*) AS n, count(*) FILTER (WHERE score <= 2) AS low, sum(score) AS total FROM w GROUP BY word)
SELECT word, n AS reviews, low AS low_reviews, {ratio('total', 'n', 2, 1, 'DECIMAL(10,2)')} AS avg_score FROM g
"""

SALES_CUBE = _star(
    """
, l AS (
  SELECT CAST(year(purchase_date) AS SMALLINT) AS year, coalesce(customer_state, 'unknown') AS customer_state, category,
         coalesce(payment_type, 'unknown') AS payment_type, price, freight_value, order_id, customer_sk
  FROM categorized)
SELECT year, customer_state, category, payment_type, CAST(sum(price) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(freight_value) AS DECIMAL(20,2)) AS freight_value, count(*) AS items_sold,
       count(DISTINCT order_id) AS orders_count, count(DISTINCT customer_sk) AS customers
FROM l GROUP BY CUBE (year, customer_state, category, payment_type) HAVING count(*) > 0
"""
)

ORACLE_SQL: dict[str, str] = {
    "customer_rfm_scores": CUSTOMER_RFM_SCORES,
    "customer_address_history": CUSTOMER_ADDRESS_HISTORY,
    "fact_address_at_purchase": FACT_ADDRESS_AT_PURCHASE,
    "daily_open_orders": DAILY_OPEN_ORDERS,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
    "review_words_by_score": REVIEW_WORDS_BY_SCORE,
    "sales_cube": SALES_CUBE,
    "monthly_revenue_yoy": MONTHLY_REVENUE_YOY,
    "monthly_revenue": MONTHLY_REVENUE,
    "previous_period_lag": PREVIOUS_PERIOD_LAG,
    "seller_rank_in_state": SELLER_RANK_IN_STATE,
    "order_lines": ORDER_LINES,
    "warehouse_row_counts": WAREHOUSE_ROW_COUNTS,
    "top_sellers_per_state": TOP_SELLERS_PER_STATE,
    "seller_revenue": SELLER_REVENUE,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_seller": DIM_SELLER,
    "dim_order_status": DIM_ORDER_STATUS,
    "dim_payment_type": DIM_PAYMENT_TYPE,
    "payment_rollup": PAYMENT_ROLLUP,
    "fact_order_items": FACT_ORDER_ITEMS,
    "fact_clustered_layout": FACT_ORDER_ITEMS,
    "load_reconciliation": LOAD_RECONCILIATION,
    "revenue_trend_monthly": REVENUE_TREND_MONTHLY,
    "revenue_trend_yearly": REVENUE_TREND_YEARLY,
    "top_sellers_overall": TOP_SELLERS_OVERALL,
    "top_categories": TOP_CATEGORIES,
    "customers_by_state": CUSTOMERS_BY_STATE,
    "customer_order_frequency": CUSTOMER_ORDER_FREQUENCY,
    "payment_method_mix": PAYMENT_METHOD_MIX,
    "installment_patterns": INSTALLMENT_PATTERNS,
    "order_status_mix": ORDER_STATUS_MIX,
    "delivery_performance": DELIVERY_PERFORMANCE,
    "sales_by_state": SALES_BY_STATE,
    "state_map_points": STATE_MAP_POINTS,
    "daily_orders_calendar": DAILY_ORDERS_CALENDAR,
    "moving_average_daily_revenue": MOVING_AVERAGE_DAILY_REVENUE,
    "cumulative_revenue_by_year": CUMULATIVE_REVENUE_BY_YEAR,
    "weekday_hour_orders": WEEKDAY_HOUR_ORDERS,
    "cancellation_rate_monthly": CANCELLATION_RATE_MONTHLY,
    "monthly_cohort_retention": MONTHLY_COHORT_RETENTION,
    "new_vs_returning_customers_monthly": NEW_VS_RETURNING_CUSTOMERS_MONTHLY,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION,
    "freight_share_by_category": FREIGHT_SHARE_BY_CATEGORY,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY,
    "category_review_scores": CATEGORY_REVIEW_SCORES,
    "review_score_by_delivery_delay": REVIEW_SCORE_BY_DELIVERY_DELAY,
    "review_response_times": REVIEW_RESPONSE_TIMES,
    "seller_scorecard": SELLER_SCORECARD,
    "late_delivery_by_seller_state": LATE_DELIVERY_BY_SELLER_STATE,
    "seller_customer_state_flows": SELLER_CUSTOMER_STATE_FLOWS,
    "carrier_lead_time_by_route": CARRIER_LEAD_TIME_BY_ROUTE,
    "seller_rating_trend_monthly": SELLER_RATING_TREND_MONTHLY,
    "shipping_limit_compliance": SHIPPING_LIMIT_COMPLIANCE,
    "category_price_bands": CATEGORY_PRICE_BANDS,
    "busiest_purchase_days": BUSIEST_PURCHASE_DAYS,
    "state_revenue_growth_yearly": STATE_REVENUE_GROWTH_YEARLY,
    "photos_vs_sales": PHOTOS_VS_SALES,
    "seller_monthly_activity": SELLER_MONTHLY_ACTIVITY,
    "installments_by_order_value": INSTALLMENTS_BY_ORDER_VALUE,
    "approval_time_by_payment_type": APPROVAL_TIME_BY_PAYMENT_TYPE,
    "order_timeline_anomalies": ORDER_TIMELINE_ANOMALIES,
    "product_attribute_gaps": PRODUCT_ATTRIBUTE_GAPS,
    "freight_by_weight_band": FREIGHT_BY_WEIGHT_BAND,
    "days_to_second_purchase": DAYS_TO_SECOND_PURCHASE,
    "category_monthly_revenue": CATEGORY_MONTHLY_REVENUE,
    "review_comment_rate_by_score": REVIEW_COMMENT_RATE_BY_SCORE,
    "surrogate_key_ranges": SURROGATE_KEY_RANGES,
    "zip_centroids": ZIP_CENTROIDS,
    "canonical_city_per_zip": CANONICAL_CITY_PER_ZIP,
    "seller_customer_distance": SELLER_CUSTOMER_DISTANCE,
    "duplicate_item_lines": DUPLICATE_ITEM_LINES,
    "payment_item_mismatch": PAYMENT_ITEM_MISMATCH,
    "orphan_references": ORPHAN_REFERENCES,
    "rejected_item_lines": REJECTED_ITEM_LINES,
    "staging_profile": STAGING_PROFILE,
    "staging_row_counts": STAGED_ROW_COUNTS,
    "build_warehouse": WAREHOUSE_ROW_COUNTS,
}
