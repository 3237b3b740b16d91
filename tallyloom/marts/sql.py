"""DuckDB reference SQL defining the expected results of the mart queries."""

from tallyloom.sources.sql import CUSTOMER_ATTRIBUTES, ROW_COLUMNS, STAR_ORDERS

LOAD_DATE = "TIMESTAMP '2024-12-10 00:00:00'"
REPORT_COLUMNS = (
    f"customer_id, {CUSTOMER_ATTRIBUTES}, customer_expenses, platform_money, count_order, "
    "avg_price_order, median_time_order_completed, top_master, count_order_created, "
    "count_order_in_progress, count_order_delivery, count_order_done, count_order_not_done, "
    "report_period"
)

# DuckDB divides decimals as floating point, so use integer tenths of a cent for exact rounding.
_MEAN_PRICE = """round(
    ((sum(product_price) * 1000)::HUGEINT // nullif(count(product_price), 0))::DECIMAL(30, 0)
    * 0.001, 2)"""
_SHARED_METRICS = f"""count(*) AS count_order,
    round(sum(product_price) * 0.9, 2) AS net_amount,
    round(sum(product_price) * 0.1)::BIGINT AS platform_money,
    {_MEAN_PRICE} AS mean_price,
    median(diff_order_date)::DECIMAL(10, 1) AS median_time_order_completed,
    count(*) FILTER (order_status = 'done') AS count_order_done"""


def _top_craftsmen_sql(orders: str) -> str:
    return f"""(
    SELECT customer_id, craftsman_id, craftsman_name AS top_master, count(*) AS count_craftsman,
           count(*) OVER (PARTITION BY customer_id, count(*)) AS tied_craftsmen
    FROM {orders} GROUP BY customer_id, craftsman_id, craftsman_name
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY count(*) DESC, craftsman_name IS NULL, craftsman_id) = 1)"""


def customer_months_sql(orders: str = "star_orders") -> str:
    """Return SQL for all customer months in `orders`, valid and invalid, with `bad_columns`."""
    null_checks = ", ".join(
        f"if({c} IS NULL, '{c}', NULL)" for c in CUSTOMER_ATTRIBUTES.split(", ")
    )
    return f"""(
    SELECT *, try_cast(net_amount AS DECIMAL(15, 2)) AS customer_expenses,
           try_cast(mean_price AS DECIMAL(10, 2)) AS avg_price_order,
           concat_ws(',', {null_checks},
                     if(abs(net_amount) < 10000000000000, NULL, 'customer_expenses'),
                     if(abs(mean_price) < 100000000, NULL, 'avg_price_order'),
                     if(top_master IS NULL, 'top_master', NULL)) AS bad_columns
    FROM (SELECT customer_id, {CUSTOMER_ATTRIBUTES}, report_period, min(order_id) AS id,
                 {_SHARED_METRICS},
                 count(*) FILTER (order_status = 'created') AS count_order_created,
                 count(*) FILTER (order_status = 'in progress') AS count_order_in_progress,
                 count(*) FILTER (order_status = 'delivery') AS count_order_delivery,
                 count(*) FILTER (order_status <> 'done') AS count_order_not_done
          FROM {orders} GROUP BY ALL)
    JOIN {_top_craftsmen_sql(orders)} USING (customer_id))"""


def customer_report(orders: str = "star_orders") -> str:
    return f"(SELECT id, {REPORT_COLUMNS} FROM {customer_months_sql(orders)} WHERE bad_columns = '')"


def craftsman_report_sql(orders: str = "star_orders") -> str:
    return f"""(
    SELECT craftsman_id, report_period, craftsman_name,
           net_amount::DECIMAL(38, 2) AS craftsman_money, platform_money,
           mean_price::DECIMAL(15, 2) AS avg_price_order, median_time_order_completed,
           count_order, count_customer, count_order_done, top_product_type
    FROM (SELECT craftsman_id, craftsman_name, report_period, {_SHARED_METRICS},
                 count(DISTINCT customer_id) AS count_customer
          FROM {orders} GROUP BY ALL)
    LEFT JOIN (SELECT craftsman_id, report_period, product_type AS top_product_type
               FROM {orders} WHERE product_type IS NOT NULL
               GROUP BY craftsman_id, report_period, product_type
               QUALIFY row_number() OVER (
                   PARTITION BY craftsman_id, report_period
                   ORDER BY count(*) DESC, product_type) = 1
    ) USING (craftsman_id, report_period))"""


CUSTOMER_REPORT = f"WITH {STAR_ORDERS} FROM {customer_report()}"

CRAFTSMAN_REPORT = f"WITH {STAR_ORDERS} FROM {craftsman_report_sql()}"

MART_LIFECYCLE = f"""
WITH {STAR_ORDERS}, stages AS (SELECT unnest(['created', 'filled', 'reset']) AS stage)
SELECT stage, 'customer_report' AS table_name,
       'id,{REPORT_COLUMNS.replace(" ", "")}' AS column_list,
       if(stage = 'filled', (SELECT count(*) FROM {customer_report()}), 0) AS row_count
FROM stages
UNION ALL
SELECT stage, 'load_dates', 'id,load_dttm', if(stage = 'filled', 1, 0) FROM stages"""

CHANGED_ORDERS = f"""
WITH {STAR_ORDERS}
SELECT order_id, customer_id, {CUSTOMER_ATTRIBUTES}, craftsman_id, craftsman_name, product_id,
       product_price, product_type, diff_order_date, order_status, report_period,
       order_load_dttm, craftsman_load_dttm, customer_load_dttm, product_load_dttm
FROM star_orders WHERE last_load_dttm > {LOAD_DATE}"""

AFFECTED_CUSTOMERS = f"""
WITH {STAR_ORDERS}
SELECT customer_id, min(order_load_dttm) <= {LOAD_DATE} AS is_known,
       count(*) FILTER (last_load_dttm > {LOAD_DATE}) AS delta_orders,
       count(DISTINCT report_period) FILTER (last_load_dttm > {LOAD_DATE}) AS delta_months,
       count(*) AS all_orders, count(DISTINCT report_period) AS all_months
FROM star_orders GROUP BY customer_id HAVING delta_orders > 0"""

CHANGE_IMPACT = f"WITH {STAR_ORDERS}" + " UNION ALL ".join(
    f"""
    SELECT 'd_{name}' AS table_name, d.{name}_id AS row_id, count(order_id) AS order_count,
           count(*) FILTER (order_load_dttm <= {LOAD_DATE}) AS unchanged_orders,
           count(DISTINCT o.customer_id) AS customer_count,
           count(DISTINCT o.customer_id || ' ' || report_period) AS customer_months
    FROM d_{name} d LEFT JOIN star_orders o ON o.{name}_id = d.{name}_id
    WHERE d.load_dttm > {LOAD_DATE} GROUP BY d.{name}_id"""
    for name in ("craftsman", "product", "customer")
)

CRAFTSMAN_POPULARITY = f"""
WITH {STAR_ORDERS}
SELECT customer_id, craftsman_id, craftsman_name, count(*) AS count_craftsman,
       (sum(count(*)) OVER (PARTITION BY customer_id))::BIGINT AS customer_orders,
       rank() OVER (PARTITION BY customer_id ORDER BY count(*) DESC) AS popularity_rank
FROM star_orders GROUP BY customer_id, craftsman_id, craftsman_name"""

TOP_CRAFTSMEN = f"WITH {STAR_ORDERS} FROM {_top_craftsmen_sql('star_orders')}"

ORDER_DETAIL = f"""
WITH {STAR_ORDERS}
SELECT {ROW_COLUMNS}, diff_order_date, report_period, last_load_dttm FROM star_orders"""
