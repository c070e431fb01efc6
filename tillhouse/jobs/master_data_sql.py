"""DuckDB SQL equivalents of the master data jobs."""

import string

from tillhouse.jobs.staging_sql import (
    PRODUCT_COLUMNS,
    PRODUCTS_CTE,
    build_conformed_master_sql,
)

CHANGES_CTE = f"""
changes AS (SELECT * FROM ({build_conformed_master_sql("master_changes")}) WHERE product_id IS NOT NULL),
versions AS (
    SELECT * FROM changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY product_id, changed_at)
    UNION ALL BY NAME
    SELECT *, false AS is_removed FROM products),
changed_products AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC NULLS LAST) = 1
        AND NOT is_removed)"""

SUPPLIER_PAIRS_CTE = """
supplier_pairs AS (
    SELECT m.supplier_id, m.supplier_name, d.supplier_name AS stored_name,
           d.supplier_id IS NOT NULL AS id_in_use,
           id_in_use AND m.supplier_name IS DISTINCT FROM d.supplier_name AS name_conflict
    FROM (SELECT DISTINCT supplier_id, supplier_name FROM master) m
    LEFT JOIN supplier_dim d ON m.supplier_id = d.supplier_id),
fresh_ids AS (
    SELECT supplier_id, supplier_name,
           row_number() OVER (ORDER BY supplier_id, supplier_name NULLS FIRST)
           + greatest((SELECT max(supplier_id) FROM master), (SELECT max(supplier_id) FROM supplier_dim))
           AS new_supplier_id
    FROM supplier_pairs WHERE name_conflict)"""

MERGE_MASTER_CHANGES = f"""
WITH {PRODUCTS_CTE}, {CHANGES_CTE}
SELECT {PRODUCT_COLUMNS}, change_id AS last_change_id FROM changed_products"""

PRODUCT_HISTORY = f"""
WITH {PRODUCTS_CTE}, {CHANGES_CTE},
states AS (
    SELECT *, if(is_removed, 'removed', concat(price + 0.0, '/', supplier_id, '/', store_id)) AS state
    FROM versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST)),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST) AS valid_to
    FROM states)
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST))::INTEGER AS version,
       price, supplier_id, store_id, changed_at AS valid_from, valid_to
FROM periods WHERE NOT is_removed"""

SUPPLIER_IDS_IN_USE = (
    f"WITH {PRODUCTS_CTE}, {SUPPLIER_PAIRS_CTE} SELECT * FROM supplier_pairs"
)

REKEY_SUPPLIERS = f"WITH {PRODUCTS_CTE}, {SUPPLIER_PAIRS_CTE} SELECT * FROM fresh_ids"

SUPPLIER_IDENTITY_GROUPS = f"""
WITH RECURSIVE names AS (
    SELECT DISTINCT supplier_id,
           translate(regexp_replace(supplier_name, '^ +| +$', '', 'g'),
                     '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS name
    FROM (SELECT supplier_id, supplier_name FROM master_data UNION ALL SELECT * FROM supplier_dim)
    WHERE supplier_id <> 0),
ties AS (SELECT supplier_id AS a, min(supplier_id) OVER (PARTITION BY name) AS b FROM names WHERE name <> ''),
links AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
lowest_reached (supplier_id, group_id) USING KEY (supplier_id) AS (
    SELECT DISTINCT supplier_id, supplier_id FROM names
    UNION ALL
    SELECT b, min(changed.group_id)
    FROM lowest_reached changed
    JOIN links ON a = changed.supplier_id
    JOIN recurring.lowest_reached known ON b = known.supplier_id
    WHERE changed.group_id < known.group_id GROUP BY b),
sales AS (SELECT supplier_id, sum(sales_amount) AS sales FROM transactions_fact GROUP BY ALL)
SELECT supplier_id, group_id, count(*) OVER members AS group_size,
       coalesce(sum(sales) OVER members, 0)::BIGINT AS group_sales
FROM lowest_reached LEFT JOIN sales USING (supplier_id) WINDOW members AS (PARTITION BY group_id)"""
