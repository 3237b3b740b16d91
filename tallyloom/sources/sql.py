"""The source rows and the star, stated in DuckDB SQL.

Each package has a module like this one. It says in plain SQL, without regard for scale and without
sharing code with the jobs, what their results must be; the tests compare the two.
"""

ORDER_COLUMNS = "order_id, order_created_date, order_completion_date, order_status"
CRAFTSMAN_ATTRIBUTES = (
    "craftsman_name, craftsman_address, craftsman_birthday, craftsman_email"
)
PRODUCT_ATTRIBUTES = "product_name, product_description, product_type, product_price"
CUSTOMER_ATTRIBUTES = (
    "customer_name, customer_address, customer_birthday, customer_email"
)
ROW_COLUMNS = f"""{ORDER_COLUMNS}, craftsman_id, {CRAFTSMAN_ATTRIBUTES},
    product_id, {PRODUCT_ATTRIBUTES}, customer_id, {CUSTOMER_ATTRIBUTES}"""

NATURAL_KEYS = {
    "craftsman": "craftsman_name, craftsman_email",
    "product": "product_name, product_description, product_price",
    "customer": "customer_name, customer_email",
}
ALL_KEY_COLUMNS = ", ".join(NATURAL_KEYS.values())
FACT_KEY = "product_id, craftsman_id, customer_id, order_created_date"


def all_not_null_sql(columns: str) -> str:
    return (
        "("
        + " AND ".join(f"{column} IS NOT NULL" for column in columns.split(", "))
        + ")"
    )


def star_join_sql(
    fact="f_order",
    craftsmen="d_craftsman",
    products="d_product",
    customers="d_customer",
):
    """The fact rows that all three dimensions know."""
    return f"""
    SELECT {ROW_COLUMNS},
           f.load_dttm AS order_load_dttm, k.load_dttm AS craftsman_load_dttm,
           c.load_dttm AS customer_load_dttm, p.load_dttm AS product_load_dttm,
           greatest(k.load_dttm, c.load_dttm, p.load_dttm) AS dimension_load_dttm,
           greatest(f.load_dttm, k.load_dttm, c.load_dttm, p.load_dttm) AS last_load_dttm,
           (order_completion_date - order_created_date)::INTEGER AS diff_order_date,
           strftime(order_created_date, '%Y-%m') AS report_period
    FROM {fact} f
    JOIN {craftsmen} k USING (craftsman_id)
    JOIN {products} p USING (product_id)
    JOIN {customers} c USING (customer_id)"""


STAR_ORDERS = f"star_orders AS ({star_join_sql()})"

SOURCE_ROWS = f"""source_rows AS (
    SELECT 'source1' AS source, {ROW_COLUMNS} FROM src1_orders_wide
    UNION ALL
    SELECT 'source2', {ROW_COLUMNS}
    FROM src2_orders_customers JOIN src2_masters_products USING (product_id, craftsman_id)
    UNION ALL
    SELECT 'source3', {ROW_COLUMNS}
    FROM src3_orders
    JOIN src3_craftsmen USING (craftsman_id) JOIN src3_customers USING (customer_id)
    UNION ALL
    SELECT 'external', {ROW_COLUMNS} FROM ext_products_orders JOIN ext_customers USING (customer_id)
)"""
