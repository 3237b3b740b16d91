"""DuckDB reference queries that define the expected report results."""

from tallyloom.sources.sql import NATURAL_KEYS, STAR_ORDERS, all_not_null_sql

_TURNOVER = "coalesce(sum(product_price), 0)::DECIMAL(38, 2)"
_EXPENSES = "round(coalesce(sum(product_price), 0) * 0.9, 2)::DECIMAL(38, 2)"
_MONTH_NUMBER = "(year(order_created_date) * 12 + month(order_created_date))::INTEGER"

REVENUE_ROLLUP = f"WITH {STAR_ORDERS}" + " UNION ALL ".join(
    f"""
    SELECT '{level}' AS level, period, kind AS product_type, count(*) AS count_order,
           count(DISTINCT customer_id) AS count_customer,
           count(DISTINCT craftsman_id) AS count_craftsman,
           {_TURNOVER} AS turnover, round(turnover * 0.1)::BIGINT AS platform_money
    FROM (SELECT *, {period}::VARCHAR AS period, {product_type}::VARCHAR AS kind FROM star_orders)
    GROUP BY period, kind"""
    for level, period, product_type in (
        ("month_type", "report_period", "product_type"),
        ("month", "report_period", "NULL"),
        ("year", "strftime(order_created_date, '%Y')", "NULL"),
        ("type", "NULL", "product_type"),
        ("total", "NULL", "NULL"),
    )
)

COMPLETION_PERCENTILES = f"""
WITH {STAR_ORDERS}
SELECT product_type, report_period, count(*) AS count_order,
       count(diff_order_date) AS count_completed,
       quantile_cont(diff_order_date, 0.5)::DECIMAL(12, 2) AS p50_days,
       quantile_cont(diff_order_date, 0.9)::DECIMAL(12, 2) AS p90_days,
       quantile_cont(diff_order_date, 0.99)::DECIMAL(12, 2) AS p99_days
FROM star_orders GROUP BY ALL"""

LIFETIME_SUMMARY = f"""
WITH {STAR_ORDERS}
SELECT customer_id, count(order_id) AS count_order,
       count(*) FILTER (order_status <> 'done') AS count_order_not_done,
       count(DISTINCT craftsman_id) AS count_craftsman,
       count(DISTINCT report_period) AS active_months,
       min(order_created_date) AS first_order_date, max(order_created_date) AS last_order_date,
       {_EXPENSES} AS customer_expenses,
       median(diff_order_date)::DECIMAL(10, 1) AS median_time_order_completed
FROM d_customer LEFT JOIN star_orders USING (customer_id) GROUP BY customer_id"""

SPEND_TREND = f"""
WITH {STAR_ORDERS},
months AS (SELECT customer_id, report_period, {_MONTH_NUMBER} AS m, {_EXPENSES} AS spent
           FROM star_orders GROUP BY ALL)
SELECT a.customer_id, a.report_period, a.spent AS customer_expenses,
       coalesce(sum(b.spent) FILTER (b.m = a.m - 1), 0) AS previous_month_expenses,
       sum(b.spent) FILTER (b.m >= a.m - 2) AS three_month_expenses,
       sum(b.spent) AS total_expenses,
       min(a.m - b.m) FILTER (b.m < a.m) AS months_since_previous
FROM months a JOIN months b ON a.customer_id = b.customer_id AND b.m <= a.m GROUP BY ALL"""

COHORT_RETENTION = f"""
WITH {STAR_ORDERS},
members AS (SELECT customer_id, min(report_period) AS cohort, min({_MONTH_NUMBER}) AS joined,
                   count(*) OVER (PARTITION BY min(report_period)) AS cohort_size
            FROM star_orders GROUP BY customer_id)
SELECT cohort, {_MONTH_NUMBER} - joined AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       count(*) AS count_order, {_TURNOVER} AS turnover
FROM star_orders JOIN members USING (customer_id) GROUP BY 1, 2, 3"""

MONTHLY_TOP_CRAFTSMEN = f"""
WITH {STAR_ORDERS},
sales AS (SELECT report_period, product_type, craftsman_id, craftsman_name, count(*) AS count_order,
                 {_TURNOVER} AS turnover, count(DISTINCT customer_id) AS count_customer
          FROM star_orders GROUP BY ALL)
SELECT report_period, product_type,
       (row_number() OVER (same ORDER BY count_order DESC, turnover DESC, craftsman_id))::INTEGER
           AS place,
       craftsman_id, craftsman_name, count_order, turnover, count_customer,
       count_order / sum(count_order) OVER same AS order_share
FROM sales WINDOW same AS (PARTITION BY report_period, product_type) QUALIFY place <= 10"""

ORDER_BACKLOG = f"""
WITH {STAR_ORDERS},
counted AS (
    SELECT product_type, order_created_date AS created, order_completion_date AS closed,
           count(*) AS n, sum(product_price) AS price
    FROM star_orders
    WHERE closed >= created
       OR (closed IS NULL AND order_status IN ('created', 'in progress', 'delivery'))
    GROUP BY ALL),
calendar AS (
    SELECT product_type, unnest(generate_series(
        (SELECT min(created) FROM counted), (SELECT max(created) FROM counted), INTERVAL 1 DAY
    ))::DATE AS day
    FROM (SELECT DISTINCT product_type FROM counted))
SELECT c.product_type, day,
       coalesce(sum(n) FILTER (created = day), 0)::BIGINT AS opened,
       coalesce(sum(n) FILTER (closed = day), 0)::BIGINT AS completed,
       coalesce(sum(n) FILTER (closed IS DISTINCT FROM day), 0)::BIGINT AS open_orders,
       coalesce(sum(price) FILTER (closed IS DISTINCT FROM day), 0) AS open_value
FROM calendar c LEFT JOIN counted o
  ON c.product_type IS NOT DISTINCT FROM o.product_type
 AND day BETWEEN created AND coalesce(closed, DATE '9999-12-31')
GROUP BY ALL"""

PRICE_HISTORY = f"""
SELECT product_id, {NATURAL_KEYS["product"]}, (row_number() OVER listing)::INTEGER AS version,
       first_order_date, last_order_date, count_order,
       lag(product_price) OVER listing AS previous_price,
       product_price - lag(product_price) OVER listing AS price_change,
       lead(first_order_date) OVER listing AS next_version_date
FROM (SELECT {NATURAL_KEYS["product"]}, min(p.product_id) AS product_id, count(order_id) AS count_order,
             min(order_created_date) AS first_order_date, max(order_created_date) AS last_order_date
      FROM d_product p LEFT JOIN f_order USING (product_id)
      WHERE {all_not_null_sql(NATURAL_KEYS["product"])} GROUP BY ALL HAVING count_order > 0)
WINDOW listing AS (
    PARTITION BY product_name, product_description ORDER BY first_order_date, product_price)"""

ADDRESS_HISTORY = f"""
WITH days AS (
    SELECT {NATURAL_KEYS["customer"]}, order_created_date AS day, max(customer_address) AS customer_address
    FROM (FROM src1_orders_wide UNION ALL BY NAME FROM src2_orders_customers)
    WHERE {all_not_null_sql(NATURAL_KEYS["customer"])} AND customer_address IS NOT NULL GROUP BY ALL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY {NATURAL_KEYS["customer"]} ORDER BY day)
            - row_number() OVER (PARTITION BY {NATURAL_KEYS["customer"]}, customer_address ORDER BY day)
           AS island
    FROM days)
SELECT {NATURAL_KEYS["customer"]}, (row_number() OVER person)::INTEGER AS version, customer_address,
       min(day) AS valid_from, lead(min(day)) OVER person AS valid_to, count(*) AS order_days
FROM islands GROUP BY {NATURAL_KEYS["customer"]}, customer_address, island
WINDOW person AS (PARTITION BY {NATURAL_KEYS["customer"]} ORDER BY min(day))"""
