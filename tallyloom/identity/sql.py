"""Reference implementation of identity clustering in DuckDB SQL."""

IDENTITY_CLUSTERS = """
WITH RECURSIVE account_rows AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY origin DESC, customer_id) AS account
    FROM (SELECT 'warehouse' AS origin, * FROM d_customer
          UNION ALL BY NAME SELECT 'external' AS origin, * FROM ext_customers)),
accounts AS (SELECT DISTINCT account, origin, customer_id FROM account_rows),
traits AS MATERIALIZED (
    SELECT account, [lower(trim(customer_email, ' '))] AS trait
    FROM account_rows WHERE trim(customer_email, ' ') <> ''
    UNION
    SELECT account, [lower(trim(customer_name, ' ')), customer_birthday::VARCHAR]
    FROM account_rows
    WHERE trim(customer_name, ' ') <> '' AND customer_birthday <> DATE '1900-01-01'),
reach AS (
    SELECT account, account AS other FROM accounts
    UNION
    SELECT r.account, b.account
    FROM reach r JOIN traits a ON a.account = r.other JOIN traits b ON a.trait = b.trait),
clusters AS (SELECT account, min(other) AS head, count(*) AS cluster_size FROM reach GROUP BY ALL)
SELECT a.origin, a.customer_id, h.origin AS cluster_origin, h.customer_id AS cluster_id,
       cluster_size
FROM clusters c JOIN accounts a ON a.account = c.account JOIN accounts h ON h.account = c.head"""
