"""DuckDB reference SQL for the expected results of the data quality checks."""

from tallyloom.marts.sql import customer_months_sql, customer_report
from tallyloom.sources.sql import (
    ALL_KEY_COLUMNS,
    FACT_KEY,
    NATURAL_KEYS,
    SOURCE_ROWS,
    STAR_ORDERS,
    all_not_null_sql,
)
from tallyloom.warehouse.sql import resolve_ids_sql, upsert_sql

_ID_COLUMNS = "order_id, craftsman_id, product_id, customer_id"
_ORDER_TABLES = {
    "source1": "src1_orders_wide",
    "source2": "src2_orders_customers",
    "source3": "src3_orders",
    "external": "ext_products_orders",
}

UNMATCHED_ORDERS = f"""
SELECT *, count(*) AS row_count FROM (
    SELECT 'source2' AS source, {_ID_COLUMNS}, 'product_craftsman' AS missing
    FROM src2_orders_customers ANTI JOIN src2_masters_products USING (product_id, craftsman_id)
    UNION ALL
    SELECT 'source3', {_ID_COLUMNS},
           CASE WHEN craftsman_id IN (SELECT craftsman_id FROM src3_craftsmen)
                THEN if(customer_id IN (SELECT customer_id FROM src3_customers), NULL, 'customer')
                WHEN customer_id IN (SELECT customer_id FROM src3_customers) THEN 'craftsman'
                ELSE 'both' END
    FROM src3_orders
    UNION ALL
    SELECT 'external', {_ID_COLUMNS}, 'customer'
    FROM ext_products_orders ANTI JOIN ext_customers USING (customer_id)
) WHERE missing IS NOT NULL GROUP BY ALL"""

ROW_ACCOUNTING = f"WITH {SOURCE_ROWS}, unmatched AS ({UNMATCHED_ORDERS})" + " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, (SELECT count(*) FROM {table}) AS order_rows,
           (SELECT coalesce(sum(row_count), 0)::BIGINT FROM unmatched u WHERE u.source = '{source}')
               AS unmatched_rows,
           (SELECT count(*) FROM source_rows r WHERE r.source = '{source}') AS joined_rows,
           count(*) AS distinct_rows, count(*) FILTER (NOT {all_not_null_sql(ALL_KEY_COLUMNS)}) AS null_key_rows,
           count(DISTINCT ({ALL_KEY_COLUMNS}, order_created_date)) FILTER ({all_not_null_sql(ALL_KEY_COLUMNS)})
               AS order_keys
    FROM (SELECT DISTINCT * FROM source_rows WHERE source = '{source}')"""
    for source, table in _ORDER_TABLES.items()
)

NULL_KEY_ROWS = f"""
WITH {SOURCE_ROWS}
SELECT DISTINCT *,
       concat_ws(',', {", ".join(f"if({c} IS NULL, '{c}', NULL)" for c in ALL_KEY_COLUMNS.split(", "))})
           AS null_columns
FROM source_rows WHERE NOT {all_not_null_sql(ALL_KEY_COLUMNS)}"""

KEY_CONFLICTS = f"WITH {SOURCE_ROWS}" + " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, {entity}_name AS name, {detail} AS detail, {price} AS price,
           count(DISTINCT row({attributes})) AS version_count, count(DISTINCT source) AS source_count,
           min(order_created_date) AS first_order_date, max(order_created_date) AS last_order_date
    FROM source_rows WHERE {all_not_null_sql(NATURAL_KEYS[entity])}
    GROUP BY {NATURAL_KEYS[entity]} HAVING version_count > 1"""
    for entity, detail, price, attributes in (
        ("product", "product_description", "product_price", "product_type"),
        (
            "craftsman",
            "craftsman_email",
            "NULL",
            "craftsman_address, craftsman_birthday",
        ),
        ("customer", "customer_email", "NULL", "customer_address, customer_birthday"),
    )
)

ORDER_COLLISIONS = f"""
WITH {SOURCE_ROWS}
SELECT {ALL_KEY_COLUMNS}, order_created_date, count(DISTINCT (source, order_id)) AS source_orders,
       count(DISTINCT source) AS source_count,
       count(DISTINCT (order_completion_date, order_status)) AS state_count
FROM source_rows WHERE {all_not_null_sql(ALL_KEY_COLUMNS)}
GROUP BY ALL HAVING source_orders > 1 OR state_count > 1"""

SOURCE_OVERLAP = f"WITH {SOURCE_ROWS}" + " UNION ALL ".join(f"""
    SELECT '{entity}' AS entity, {", ".join(f"in_{source}" for source in _ORDER_TABLES)},
           count(*) AS key_count, count(known) AS known_count
    FROM (SELECT {key}, {", ".join(f"bool_or(source = '{s}') AS in_{s}" for s in _ORDER_TABLES)}
          FROM source_rows WHERE {all_not_null_sql(key)} GROUP BY ALL)
    LEFT JOIN (SELECT DISTINCT {key}, 1 AS known FROM d_{entity}) USING ({key})
    GROUP BY ALL""" for entity, key in NATURAL_KEYS.items())

FREQUENT_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{name}_id' AS column_name, {name}_id AS key_id, count(*) AS estimated_orders,
           (SELECT count(*) FROM f_order) AS total_orders
    FROM f_order GROUP BY {name}_id HAVING count(*) * 200 >= (SELECT count(*) FROM f_order)"""
    for name in NATURAL_KEYS
)


def _build_key_rules(
    table: str, id_column: str, natural_key: str
) -> list[tuple[str, str, str]]:
    return [
        (table, f"{violation_type}_{key_type}", predicate)
        for key_type, columns in (("id", id_column), ("key", natural_key))
        for violation_type, predicate in (
            ("null", f"NOT {all_not_null_sql(columns)}"),
            (
                "repeated",
                f"{all_not_null_sql(columns)} AND count(*) OVER (PARTITION BY {columns}) > 1",
            ),
        )
    ]


_RULES = [
    *(
        rule
        for name, key in NATURAL_KEYS.items()
        for rule in _build_key_rules(f"d_{name}", f"{name}_id", key)
    ),
    *_build_key_rules("f_order", "order_id", FACT_KEY),
    *(
        ("f_order", f"missing_{n}", f"{n}_id NOT IN (SELECT {n}_id FROM d_{n})")
        for n in NATURAL_KEYS
    ),
]
CONSTRAINT_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS row_count,
           count(*) FILTER (broken) AS violating_rows, violating_rows = 0 AS passed
    FROM (SELECT {predicate} AS broken FROM {table})"""
    for table, rule, predicate in _RULES
)

_MISSING_DIMENSIONS = ", ".join(
    f"if({n}_id IN (SELECT {n}_id FROM d_{n}), NULL, '{n}')" for n in NATURAL_KEYS
)
ORPHAN_ORDERS = f"""
SELECT order_id, {FACT_KEY}, concat_ws(',', {_MISSING_DIMENSIONS}) AS missing FROM f_order WHERE missing <> ''
"""

REPORT_REJECTS = f"""
WITH {STAR_ORDERS}
SELECT customer_id, report_period, count_order, bad_columns
FROM {customer_months_sql()} WHERE bad_columns <> ''"""

SOURCE_RECONCILIATION = f"""
WITH {SOURCE_ROWS}, {STAR_ORDERS},
sent AS (SELECT {ALL_KEY_COLUMNS}, order_created_date,
                list((order_completion_date, order_status)) AS s
         FROM source_rows WHERE {all_not_null_sql(ALL_KEY_COLUMNS)} GROUP BY ALL),
kept AS (SELECT {ALL_KEY_COLUMNS}, order_created_date,
                list((order_completion_date, order_status)) AS w
         FROM star_orders WHERE {all_not_null_sql(ALL_KEY_COLUMNS)} GROUP BY ALL)
SELECT strftime(order_created_date, '%Y-%m') AS report_period,
       count(*) FILTER (list_has_any(s, w)) AS matching,
       count(*) FILTER (NOT list_has_any(s, w)) AS differing,
       count(*) FILTER (w IS NULL) AS only_in_sources,
       count(*) FILTER (s IS NULL) AS only_in_warehouse
FROM sent FULL JOIN kept USING ({ALL_KEY_COLUMNS}, order_created_date) GROUP BY ALL"""

REPORT_RECONCILIATION = f"""
WITH {STAR_ORDERS}, report AS {customer_report()},
facts AS (
    SELECT strftime(f.order_created_date, '%Y-%m') AS report_period, count(*) AS fact_orders,
           count(*) - count(o.order_id) AS orphan_orders,
           count(o.order_id) - count(r.id) AS rejected_orders,
           coalesce(sum(product_price) FILTER (r.id IS NOT NULL), 0) AS reported_price
    FROM f_order f LEFT JOIN star_orders o ON o.order_id = f.order_id
    LEFT JOIN report r ON r.customer_id = o.customer_id AND r.report_period = o.report_period
    GROUP BY 1)
SELECT *, (reported_price - customer_expenses - platform_money)::DECIMAL(38, 2) AS rounding_gap
FROM (SELECT report_period, fact_orders, orphan_orders, rejected_orders,
             coalesce(sum(count_order), 0)::BIGINT AS reported_orders, reported_price,
             coalesce(sum(customer_expenses), 0) AS customer_expenses,
             coalesce(sum(platform_money), 0)::BIGINT AS platform_money
      FROM facts LEFT JOIN report USING (report_period) GROUP BY ALL)"""

_OPEN_STATUSES = "'created', 'in progress', 'delivery'"
STATE_ANOMALIES = " UNION ALL ".join(
    f"""
    SELECT order_id, '{issue}' AS issue, order_created_date, order_completion_date, order_status
    FROM f_order WHERE {predicate}"""
    for issue, predicate in (
        ("null_status", "order_status IS NULL"),
        ("unknown_status", f"order_status NOT IN ({_OPEN_STATUSES}, 'done')"),
        (
            "done_without_date",
            "order_status = 'done' AND order_completion_date IS NULL",
        ),
        (
            "date_while_open",
            f"order_status IN ({_OPEN_STATUSES}) AND order_completion_date IS NOT NULL",
        ),
        ("completed_before_created", "order_completion_date < order_created_date"),
    )
)

ARRIVAL_LAGS = """
SELECT report_period, load_period, count(*) AS order_count,
       count(*) FILTER (days > 1) AS late_orders, median(days)::DECIMAL(10, 1) AS median_lag_days,
       max(days)::INTEGER AS max_lag_days, load_period > report_period AS reopens_month
FROM (SELECT strftime(order_created_date, '%Y-%m') AS report_period,
             strftime(load_dttm, '%Y-%m') AS load_period,
             load_dttm::DATE - greatest(order_created_date, order_completion_date) AS days
      FROM f_order)
GROUP BY report_period, load_period"""

DUPLICATE_ORDERS = f"""
SELECT {FACT_KEY}, min(order_id) AS first_order_id, count(*) AS row_count,
       coalesce(sum(product_price) - min(product_price), 0)::DECIMAL(38, 2) AS repeated_turnover
FROM f_order LEFT JOIN d_product USING (product_id) GROUP BY ALL HAVING row_count > 1"""

_STATUS_SEQUENCE = "['created', 'in progress', 'delivery', 'done']"
STATUS_TRANSITIONS = f"""
WITH {SOURCE_ROWS}, {upsert_sql("order", resolve_ids_sql("source_rows"))}
SELECT old_order_status AS stored_status, order_status AS source_status,
       (list_position({_STATUS_SEQUENCE}, order_status)
        < list_position({_STATUS_SEQUENCE}, old_order_status)) IS TRUE AS moves_back,
       count(*) AS order_count,
       count(old_order_completion_date) FILTER (order_completion_date IS NULL) AS dates_erased
FROM loaded_order WHERE action IN ('updated', 'unchanged') GROUP BY ALL"""

_ORDER_DAYS = " UNION ALL ".join(
    f"SELECT '{source}' AS source, order_created_date AS day, order_id FROM {table}"
    for source, table in _ORDER_TABLES.items()
)
DAILY_VOLUME = f"""
WITH sent AS ({_ORDER_DAYS}),
calendar AS (
    SELECT source,
           unnest(generate_series(min(day), (SELECT max(day) FROM sent), INTERVAL 1 DAY))::DATE
               AS day
    FROM sent GROUP BY source)
SELECT source, day, count(order_id) AS order_rows,
       avg(count(order_id)) OVER (
           PARTITION BY source ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
       ) AS usual_rows,
       (order_rows * 2 < usual_rows) IS TRUE AS is_quiet
FROM calendar LEFT JOIN sent USING (source, day) GROUP BY source, day"""
