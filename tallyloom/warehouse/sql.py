"""DuckDB reference SQL that defines the expected results of the warehouse queries.

Surrogate ids for new rows depend on the load, so the statements omit those columns.
"""

from tallyloom.sources.sql import (
    CRAFTSMAN_ATTRIBUTES,
    CUSTOMER_ATTRIBUTES,
    FACT_KEY,
    NATURAL_KEYS,
    PRODUCT_ATTRIBUTES,
    ROW_COLUMNS,
    SOURCE_ROWS,
    all_not_null_sql,
)

_RUN_TIME = "TIMESTAMP '2025-01-01 03:00:00'"
_ATTRIBUTES = {
    "craftsman": ["craftsman_address", "craftsman_birthday"],
    "product": ["product_type"],
    "customer": ["customer_address", "customer_birthday"],
    "order": ["order_completion_date", "order_status"],
}
_TABLES = {name: f"d_{name}" for name in NATURAL_KEYS} | {"order": "f_order"}
_STATUS_RANK = (
    "list_position(['created', 'in progress', 'delivery', 'done'], order_status)"
)


def upsert_sql(entity: str, source: str, existing: str = "true") -> str:
    """Build the `loaded_<entity>` CTE, which upserts `source` into the rows matching `existing`."""
    key = NATURAL_KEYS.get(entity, FACT_KEY)
    attributes = _ATTRIBUTES[entity]
    sort_keys = ["order_created_date", *attributes]
    if entity == "order":
        sort_keys = ["order_completion_date", _STATUS_RANK, "order_status"]
    change_condition = " OR ".join(
        f"n.{name} IS DISTINCT FROM o.{name}" for name in attributes
    )
    return f"""loaded_{entity} AS MATERIALIZED (
    SELECT coalesce(o.{entity}_id, 1e15::BIGINT + row_number() OVER ()) AS {entity}_id,
           o.{entity}_id AS prior_id, {key},
           {", ".join(f"if(sent, n.{a}, o.{a}) AS {a}, o.{a} AS old_{a}" for a in attributes)},
           if(sent, {_RUN_TIME}, o.load_dttm) AS load_dttm,
           CASE WHEN o.{entity}_id IS NULL THEN 'inserted' WHEN sent IS NULL THEN 'kept'
                WHEN {change_condition} THEN 'updated' ELSE 'unchanged' END AS action
    FROM (FROM {_TABLES[entity]} WHERE {existing}) o
    FULL JOIN (
        SELECT {key}, {", ".join(attributes)}, true AS sent FROM {source} WHERE {all_not_null_sql(key)}
        QUALIFY row_number() OVER (
            PARTITION BY {key} ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in sort_keys)}) = 1
    ) n USING ({key}))"""


def resolve_ids_sql(source: str, table_prefix: str = "d_") -> str:
    """Build a subquery joining `source` to the lowest id per key in `<table_prefix><entity>`."""
    lookup_joins = " ".join(
        f"LEFT JOIN (SELECT {key}, min({name}_id) AS {name}_id FROM {table_prefix}{name} GROUP BY ALL)"
        f" USING ({key})"
        for name, key in NATURAL_KEYS.items()
    )
    source_id_aliases = ", ".join(f"{name}_id AS source_{name}_id" for name in _TABLES)
    return (
        f"(FROM (SELECT * RENAME ({source_id_aliases}) FROM {source}) {lookup_joins})"
    )


def load_sql(source: str = "source_rows", existing: str = "true") -> str:
    """Build the CTEs for the four `loaded_` tables after a complete load."""
    dimension_ctes = ", ".join(
        upsert_sql(name, source, existing) for name in NATURAL_KEYS
    )
    return f"{SOURCE_ROWS}, {dimension_ctes}, {upsert_sql('order', resolve_ids_sql(source, 'loaded_'), existing)}"


_LOADED_ORDERS = f"""order_created_date, order_completion_date, order_status, f.load_dttm,
       {CRAFTSMAN_ATTRIBUTES}, {PRODUCT_ATTRIBUTES}, {CUSTOMER_ATTRIBUTES}
FROM loaded_order f
LEFT JOIN loaded_craftsman USING (craftsman_id)
LEFT JOIN loaded_product USING (product_id)
LEFT JOIN loaded_customer USING (customer_id)"""

ORDERS_AFTER_LOAD = (
    f"WITH {load_sql()} SELECT f.prior_id AS prior_order_id, {_LOADED_ORDERS}"
)

ORDERS_AFTER_FIRST_LOAD = f"WITH {load_sql(existing='false')} SELECT {_LOADED_ORDERS}"

OVERWRITTEN_VALUES = f"WITH {load_sql()}" + " UNION ALL ".join(
    f"""
    SELECT '{_TABLES[entity]}' AS table_name, prior_id AS row_id, '{name}' AS column_name,
           old_{name}::VARCHAR AS old_value, {name}::VARCHAR AS new_value
    FROM loaded_{entity} WHERE prior_id IS NOT NULL AND {name} IS DISTINCT FROM old_{name}"""
    for entity, names in _ATTRIBUTES.items()
    for name in names
)

_EXTERNAL_ROWS = "(FROM source_rows WHERE source = 'external')"
ONBOARDED_PEOPLE = f"WITH {load_sql(_EXTERNAL_ROWS)}" + " UNION ALL ".join(
    f"""
    SELECT '{role}' AS role, {role}_name AS name, {role}_email AS email, p.prior_id,
           (SELECT count(*) FROM f_order WHERE {role}_id = p.id) AS orders_before,
           (SELECT count(*) FROM loaded_order WHERE {role}_id = p.id) AS orders_after
    FROM (SELECT {NATURAL_KEYS[role]}, min(prior_id) AS prior_id, min({role}_id) AS id
          FROM loaded_{role} WHERE action <> 'kept' GROUP BY ALL) p"""
    for role in ("craftsman", "customer")
)

COUNTS_AFTER_RESTART = f"WITH {load_sql()}" + " UNION ALL ".join(f"""
    SELECT unnest(['restarted', 'repeated']) AS stage, '{table}' AS table_name,
           count(*) AS row_count, count(*) AS distinct_ids, count(*) - count(prior_id) AS new_rows,
           count(*) FILTER (load_dttm = {_RUN_TIME}) AS stamped_rows, 0::BIGINT AS lost_rows
    FROM loaded_{entity}""" for entity, table in _TABLES.items())

DISTINCT_SOURCE_ROWS = (
    f"WITH {SOURCE_ROWS} SELECT DISTINCT {ROW_COLUMNS} FROM source_rows"
)

UPSERTED_CRAFTSMEN = f"""
WITH {SOURCE_ROWS}, {upsert_sql("craftsman", "source_rows")}
SELECT prior_id, {CRAFTSMAN_ATTRIBUTES}, load_dttm, action FROM loaded_craftsman"""

UPSERTED_PRODUCTS = f"""
WITH {SOURCE_ROWS}, {upsert_sql("product", "source_rows")}
SELECT prior_id, {PRODUCT_ATTRIBUTES}, load_dttm, action FROM loaded_product"""

UPSERTED_CUSTOMERS = f"""
WITH {SOURCE_ROWS}, {upsert_sql("customer", "source_rows")}
SELECT prior_id, {CUSTOMER_ATTRIBUTES}, load_dttm, action FROM loaded_customer"""

UPSERTED_ORDERS = f"""
WITH {SOURCE_ROWS}, {upsert_sql("order", resolve_ids_sql("source_rows"))}
SELECT prior_id, {FACT_KEY}, order_completion_date, order_status, load_dttm, action
FROM loaded_order"""

RESOLVED_ORDERS = f"""
WITH {SOURCE_ROWS}
SELECT source_order_id, {FACT_KEY}, order_completion_date, order_status,
       {all_not_null_sql("product_id, craftsman_id, customer_id")} AS resolved
FROM {resolve_ids_sql(f"(SELECT DISTINCT {ROW_COLUMNS} FROM source_rows)")}"""

NEW_CUSTOMER_IDS = f"""
WITH {SOURCE_ROWS}
SELECT *, (SELECT coalesce(max(customer_id), 0) FROM d_customer)
          + row_number() OVER (ORDER BY customer_name, customer_email) AS customer_id
FROM (SELECT {NATURAL_KEYS["customer"]} FROM source_rows WHERE {all_not_null_sql(NATURAL_KEYS["customer"])}
      EXCEPT SELECT {NATURAL_KEYS["customer"]} FROM d_customer)"""

ID_CROSSWALK = (
    f"WITH {SOURCE_ROWS}, traced AS {resolve_ids_sql('source_rows')}"
    + " UNION ALL ".join(f"""
    SELECT source, '{name}' AS entity, source_{name}_id AS source_id, {name}_id AS warehouse_id,
           count(DISTINCT source_order_id) AS order_count
    FROM traced GROUP BY ALL""" for name in NATURAL_KEYS)
)

REMOVED_DUPLICATES = " UNION ALL ".join(f"""
    SELECT 'd_{name}' AS table_name, id AS removed_id, min(id) OVER same AS kept_id,
           n AS orders_moved, (sum(n) OVER same)::BIGINT AS orders_after
    FROM (SELECT {key}, d.{name}_id AS id, count(order_id) AS n
          FROM d_{name} d LEFT JOIN f_order USING ({name}_id) WHERE {all_not_null_sql(key)} GROUP BY ALL)
    WINDOW same AS (PARTITION BY {key})
    QUALIFY removed_id <> kept_id""" for name, key in NATURAL_KEYS.items())
