"""Reference SQL (DuckDB dialect) stating what the record-level jobs return.

Tests register the raw tables as views under their names and compare these
results with the Spark jobs.  ``ACCEPTED_TXN_SQL`` is the shared base: the
distinct, typed, accepted transaction records.
"""

WS = "' \\t\\n\\r'"

TYPED_TXN_SQL = """
SELECT file_name, ordinal, loaded_at,
       CASE WHEN regexp_full_match(trim(txn_id), '[0-9]+') THEN TRY_CAST(trim(txn_id) AS BIGINT) END AS txn_id,
       CASE WHEN regexp_full_match(trim(rep_id), '[0-9]+') THEN TRY_CAST(trim(rep_id) AS BIGINT) END AS rep_id,
       trim(customer[1]) AS customer_name,
       trim(country[1]) AS country,
       trim(sale.product) AS product_name,
       CASE WHEN regexp_full_match(trim(sale.unitcost), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN TRY_CAST(trim(sale.unitcost) AS DECIMAL(18,6)) END AS unit_cost,
       trim(sale.currency) AS currency,
       CASE WHEN regexp_full_match(trim(sale.qty), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN TRY_CAST(trunc(TRY_CAST(trim(sale.qty) AS DECIMAL(38,10))) AS INTEGER) END AS qty,
       CASE WHEN regexp_full_match(trim(sale.date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(trim(sale.date), '%m/%d/%Y') AS DATE) END AS sale_date
FROM (SELECT DISTINCT ON (file_name, ordinal) * FROM txn_records)
"""

ACCEPTED_TXN_SQL = f"""
SELECT file_name, ordinal, loaded_at, txn_id, rep_id, customer_name, country, product_name,
       unit_cost, currency, qty, sale_date, CAST(year(sale_date) AS INTEGER) AS year
FROM ({TYPED_TXN_SQL})
WHERE txn_id IS NOT NULL AND rep_id IS NOT NULL
  AND coalesce(customer_name, '') <> '' AND coalesce(country, '') <> '' AND coalesce(product_name, '') <> ''
  AND unit_cost IS NOT NULL AND qty IS NOT NULL AND sale_date IS NOT NULL
"""

TXN_REJECT_KEYS_SQL = f"""
SELECT file_name, ordinal, 'txn' AS kind FROM (SELECT DISTINCT file_name, ordinal FROM txn_records)
EXCEPT
SELECT file_name, ordinal, 'txn' AS kind FROM ({ACCEPTED_TXN_SQL})
"""


def with_accepted(body: str) -> str:
    """Prefix a query over the view name ``accepted`` with the accepted-records CTE."""
    return f"WITH accepted AS ({ACCEPTED_TXN_SQL})\n{body}"


def _mean_cents_sql(total: str, count: str) -> str:
    """Half-up (away from zero) rounding of total/count to cents in exact integer arithmetic."""
    micros = f"CAST(({total}) * 1000000 AS HUGEINT)"
    return (
        f"CAST((CASE WHEN {micros} >= 0 THEN (2 * {micros} + ({count}) * 10000) // (({count}) * 20000) "
        f"ELSE -((2 * (-{micros}) + ({count}) * 10000) // (({count}) * 20000)) END) AS DECIMAL(38,0)) / 100"
    )


TYPED_REPS_SQL = """
SELECT file_name, ordinal,
       CASE WHEN regexp_full_match(regexp_replace(trim(rid), '^([^r]*)r', '\\1'), '[0-9]+')
            THEN TRY_CAST(regexp_replace(trim(rid), '^([^r]*)r', '\\1') AS BIGINT) END AS rep_id,
       trim(surname) AS surname, trim(first_name) AS first_name, trim(phone) AS phone,
       trim(hiredate) AS hiredate, trim(commission) AS commission, trim(territory) AS territory,
       trim(certified) AS certified
FROM (SELECT DISTINCT ON (file_name, ordinal) * FROM rep_records)
"""

REPS_SQL = f"""
SELECT rep_id, surname, first_name, phone,
       CASE WHEN regexp_full_match(hiredate, '[A-Za-z]{{3}} [0-9]{{1,2}} [0-9]{{4}}')
            THEN CAST(try_strptime(hiredate, '%b %d %Y') AS DATE) END AS hire_date,
       CASE WHEN regexp_full_match(regexp_replace(commission, '%', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN TRY_CAST(regexp_replace(commission, '%', '') AS DOUBLE) / 100 END AS commission,
       territory, certified IS NOT NULL AS certified
FROM (
  SELECT *, row_number() OVER (PARTITION BY rep_id ORDER BY file_name, ordinal) AS rn
  FROM ({TYPED_REPS_SQL})
  WHERE rep_id IS NOT NULL AND surname IS NOT NULL AND first_name IS NOT NULL AND phone IS NOT NULL
    AND hiredate IS NOT NULL AND commission IS NOT NULL AND territory IS NOT NULL
) WHERE rn = 1
"""

PRODUCTS_SQL = with_accepted("""
SELECT row_number() OVER (ORDER BY file_name, ordinal) AS product_id, product_name, unit_cost, currency
FROM (SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY file_name, ordinal) AS rn FROM accepted)
WHERE rn = 1
""")

CUSTOMERS_SQL = with_accepted("""
SELECT row_number() OVER (ORDER BY file_name, ordinal) AS customer_id, customer_name, country
FROM (SELECT *, row_number() OVER (PARTITION BY customer_name ORDER BY file_name, ordinal) AS rn FROM accepted)
WHERE rn = 1
""")

SALES_SQL = with_accepted("""
SELECT row_number() OVER (PARTITION BY year ORDER BY file_name, ordinal) AS sale_id, txn_id, rep_id,
       customer_name, product_name, country, sale_date, qty, year
FROM accepted
""")

TIME_DIM_SQL = with_accepted("""
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, d AS date,
       CAST(month(d) AS INTEGER) AS month, CAST((month(d) + 2) // 3 AS INTEGER) AS quarter,
       CAST(year(d) AS INTEGER) AS year
FROM (SELECT DISTINCT sale_date AS d FROM accepted)
""")

COUNTRY_DIM_SQL = with_accepted("SELECT DISTINCT country AS country_name FROM accepted")

PRODUCT_DIM_SQL = f"""
SELECT product_id, product_name, CAST(unit_cost AS DECIMAL(18,2)) AS unit_cost, currency
FROM ({PRODUCTS_SQL})
"""

LINES_SQL = f"""
SELECT a.*, p.product_id, p.unit_cost AS first_cost, a.qty * p.unit_cost AS line_amount
FROM ({ACCEPTED_TXN_SQL}) a JOIN ({PRODUCTS_SQL}) p USING (product_name)
"""

SALES_FACTS_SQL = f"""
SELECT row_number() OVER (ORDER BY date_id, product_id, country) AS sale_fact_id, *
FROM (
  SELECT CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS INTEGER) AS date_id,
         product_id, country, CAST(sum(line_amount) AS DECIMAL(18,2)) AS total_amount,
         CAST(sum(qty) AS BIGINT) AS total_units, CAST(year(sale_date) AS INTEGER) AS year
  FROM ({LINES_SQL}) GROUP BY sale_date, product_id, country
)
"""

REPS_FACTS_SQL = f"""
SELECT row_number() OVER (ORDER BY date_id, rep_id) AS fact_id, *
FROM (
  SELECT r.first_name || ' ' || r.surname AS rep_name, l.rep_id,
         CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS INTEGER) AS date_id,
         CAST(sum(line_amount) AS DECIMAL(18,2)) AS total_sales_amount,
         CAST({_mean_cents_sql('sum(line_amount)', 'count(*)')} AS DECIMAL(18,2)) AS average_sales_amount,
         CAST(count(*) AS BIGINT) AS txn_count, CAST(year(sale_date) AS INTEGER) AS year
  FROM ({LINES_SQL}) l LEFT JOIN ({REPS_SQL}) r USING (rep_id)
  GROUP BY l.rep_id, r.first_name, r.surname, sale_date
)
"""

REPRICED_FACTS_SQL = f"""
WITH prices AS (
  SELECT product_name, arg_min(unit_cost, product_id) AS new_cost
  FROM known_products WHERE unit_cost IS NOT NULL GROUP BY product_name
), corrected AS (
  SELECT p.product_id, p.product_name, new_cost
  FROM ({PRODUCTS_SQL}) p JOIN prices USING (product_name) WHERE new_cost <> p.unit_cost
)
SELECT date_id, product_name, country, total_units, total_amount AS old_amount,
       CAST(round(total_units * CAST(new_cost AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS new_amount, year
FROM ({SALES_FACTS_SQL}) JOIN corrected USING (product_id)
"""

WITHDRAWN_FILES_SQL = f"""
WITH all_products AS ({PRODUCTS_SQL}),
early AS (SELECT DISTINCT file_name FROM txn_records WHERE loaded_at < TIMESTAMP '2020-01-01'),
kept AS (SELECT * FROM ({ACCEPTED_TXN_SQL}) WHERE file_name NOT IN (FROM early)),
prices AS (SELECT product_name, arg_min(unit_cost, (file_name, ordinal)) AS cost FROM kept GROUP BY product_name)
SELECT CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS INTEGER) AS date_id, product_id, country,
       CAST(sum(qty * cost) AS DECIMAL(18,2)) AS total_amount, CAST(sum(qty) AS BIGINT) AS total_units, k.year
FROM kept k JOIN prices USING (product_name) JOIN all_products USING (product_name)
GROUP BY sale_date, product_id, country, k.year
"""

BILLED_VS_BOOKED_SQL = f"""
WITH rates(code, rate) AS (VALUES ('USD', 1.00), ('EUR', 1.10), ('GBP', 1.25))
SELECT product_name, year, count(*) AS n_records, count(*) FILTER (rate IS NULL) AS n_unconverted,
       CAST(coalesce(sum(line_amount) FILTER (rate IS NOT NULL), 0) AS DECIMAL(28,2)) AS booked_revenue,
       CAST(coalesce(sum(qty * unit_cost * rate), 0) AS DECIMAL(28,2)) AS billed_revenue
FROM ({LINES_SQL}) LEFT JOIN rates ON code = upper(currency)
GROUP BY product_name, year
"""

REVENUE_BRIDGE_SQL = f"""
WITH yearly AS (
  SELECT country, customer_name, year, CAST(sum(line_amount) AS DECIMAL(38,6)) AS amount FROM ({LINES_SQL}) GROUP BY ALL
), pairs AS (
  SELECT coalesce(n.country, b.country) AS country, coalesce(n.year, b.next_year) AS year, n.amount AS now, b.amount AS before
  FROM yearly n FULL JOIN (SELECT *, year + 1 AS next_year FROM yearly) b
    ON n.country = b.country AND n.customer_name = b.customer_name AND n.year = b.next_year
), named AS (
  SELECT * FROM pairs WHERE year > (SELECT min(year) FROM yearly) AND year <= (SELECT max(year) FROM yearly)
)
SELECT country, CAST(year AS INTEGER) AS year, coalesce(sum(before), 0) AS previous_revenue,
       coalesce(sum(now) FILTER (before IS NULL), 0) AS gained, coalesce(sum(before) FILTER (now IS NULL), 0) AS lost,
       coalesce(sum(now - before) FILTER (now > before), 0) AS growth,
       coalesce(sum(before - now) FILTER (now < before), 0) AS decline, coalesce(sum(now), 0) AS revenue
FROM named GROUP BY country, year
"""

PARTITION_ROW_COUNTS_SQL = with_accepted("SELECT year, count(*) AS row_count FROM accepted GROUP BY year")

CURRENCY_MIX_BY_YEAR_SQL = with_accepted("""
SELECT year, currency, count(*) AS n_records, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(qty * unit_cost) AS DECIMAL(38,6)) AS own_amount
FROM accepted GROUP BY year, currency
""")

CUSTOMER_COUNTRY_CONFLICTS_SQL = with_accepted("""
SELECT customer_name, count(DISTINCT country) AS n_countries,
       arg_min(country, file_name || chr(0) || lpad(CAST(ordinal AS VARCHAR), 20, '0')) AS first_country,
       list_sort(list(DISTINCT country)) AS countries
FROM accepted GROUP BY customer_name HAVING count(DISTINCT country) >= 2
""")

PRODUCT_PRICE_CONFLICTS_SQL = with_accepted("""
SELECT product_name, n_prices, f.unit_cost AS first_unit_cost, f.currency AS first_currency,
       l.unit_cost AS last_unit_cost, l.currency AS last_currency
FROM (
  SELECT product_name, count(DISTINCT (unit_cost, currency)) AS n_prices,
         arg_min({'unit_cost': unit_cost, 'currency': currency}, file_name || chr(0) || lpad(CAST(ordinal AS VARCHAR), 20, '0')) AS f,
         arg_max({'unit_cost': unit_cost, 'currency': currency}, file_name || chr(0) || lpad(CAST(ordinal AS VARCHAR), 20, '0')) AS l
  FROM accepted GROUP BY product_name
) WHERE n_prices > 1
""")

LATE_ARRIVALS_BY_YEAR_SQL = with_accepted("""
SELECT year, count(*) AS n_records,
       count(*) FILTER (WHERE lag > 30) AS n_late, count(*) FILTER (WHERE lag < 0) AS n_future,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT *, date_diff('day', sale_date, CAST(loaded_at AS DATE)) AS lag FROM accepted)
GROUP BY year
""")

DUPLICATE_TXN_IDS_SQL = with_accepted("""
SELECT txn_id, count(*) AS n_records,
       min(file_name) FILTER (WHERE rn = 1) AS first_file_name, min(ordinal) FILTER (WHERE rn = 1) AS first_ordinal
FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY file_name, ordinal) AS rn FROM accepted)
GROUP BY txn_id HAVING count(*) >= 2
""")

DUPLICATE_REP_IDS_SQL = f"""
SELECT rep_id, count(*) AS n_records,
       min(file_name) FILTER (WHERE rn = 1) AS kept_file_name, min(ordinal) FILTER (WHERE rn = 1) AS kept_ordinal
FROM (SELECT *, row_number() OVER (PARTITION BY rep_id ORDER BY file_name, ordinal) AS rn
      FROM ({TYPED_REPS_SQL}) WHERE rep_id IS NOT NULL)
GROUP BY rep_id HAVING count(*) >= 2
"""

NULL_PROFILE_TXN_SQL = """
WITH r AS (SELECT DISTINCT ON (file_name, ordinal) * FROM txn_records),
m AS (
  SELECT count(*) AS n_records,
    count(*) FILTER (WHERE coalesce(trim(txn_id), '') = '') AS txn_id,
    count(*) FILTER (WHERE coalesce(trim(rep_id), '') = '') AS rep_id,
    count(*) FILTER (WHERE coalesce(trim(customer[1]), '') = '') AS customer,
    count(*) FILTER (WHERE coalesce(trim(country[1]), '') = '') AS country,
    count(*) FILTER (WHERE sale IS NULL) AS sale,
    count(*) FILTER (WHERE coalesce(trim(sale.date), '') = '') AS sale_date,
    count(*) FILTER (WHERE coalesce(trim(sale.product), '') = '') AS sale_product,
    count(*) FILTER (WHERE coalesce(trim(sale.unitcost), '') = '') AS sale_unitcost,
    count(*) FILTER (WHERE coalesce(trim(sale.currency), '') = '') AS sale_currency,
    count(*) FILTER (WHERE coalesce(trim(sale.qty), '') = '') AS sale_qty
  FROM r)
SELECT 'txn_id' AS field, txn_id AS n_missing, n_records FROM m UNION ALL
SELECT 'rep_id', rep_id, n_records FROM m UNION ALL
SELECT 'customer', customer, n_records FROM m UNION ALL
SELECT 'country', country, n_records FROM m UNION ALL
SELECT 'sale', sale, n_records FROM m UNION ALL
SELECT 'sale.date', sale_date, n_records FROM m UNION ALL
SELECT 'sale.product', sale_product, n_records FROM m UNION ALL
SELECT 'sale.unitcost', sale_unitcost, n_records FROM m UNION ALL
SELECT 'sale.currency', sale_currency, n_records FROM m UNION ALL
SELECT 'sale.qty', sale_qty, n_records FROM m
"""

ORPHAN_REP_SALES_SQL = with_accepted(f"""
SELECT rep_id, count(*) AS n_sales, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM accepted WHERE rep_id NOT IN (SELECT rep_id FROM ({REPS_SQL}))
GROUP BY rep_id
""")

SALES_LINE_AMOUNTS_SQL = f"""
SELECT file_name, ordinal, product_name, product_id, first_cost AS unit_cost, qty,
       CAST(line_amount AS DECIMAL(29,6)) AS line_amount
FROM ({LINES_SQL})
"""

SALES_WITH_REP_NAMES_SQL = with_accepted(f"""
SELECT file_name, ordinal, a.rep_id, r.first_name || ' ' || r.surname AS rep_name, r.territory
FROM accepted a LEFT JOIN ({REPS_SQL}) r USING (rep_id)
""")

CUSTOMER_FIRST_PURCHASE_COHORTS_SQL = f"""
WITH l AS ({LINES_SQL}),
c AS (SELECT customer_name, min(sale_date) AS first FROM l GROUP BY customer_name)
SELECT CAST(year(c.first) AS INTEGER) AS cohort_year, CAST(quarter(c.first) AS INTEGER) AS cohort_quarter,
       CAST(year(l.sale_date) AS INTEGER) AS year, CAST(quarter(l.sale_date) AS INTEGER) AS quarter,
       count(DISTINCT l.customer_name) AS n_customers, CAST(sum(line_amount) AS DECIMAL(28,2)) AS revenue
FROM l JOIN c USING (customer_name)
GROUP BY 1, 2, 3, 4
"""

REP_CUSTOMER_REACH_SQL = with_accepted("""
SELECT rep_id, year, count(DISTINCT customer_name) AS n_customers, count(DISTINCT country) AS n_countries,
       count(DISTINCT product_name) AS n_products, count(*) AS n_txns
FROM accepted GROUP BY rep_id, year
""")

TOP_CUSTOMERS_BY_COUNTRY_SQL = f"""
SELECT country, rank, customer_name, revenue FROM (
  SELECT country, customer_name, revenue,
         CAST(row_number() OVER (PARTITION BY country ORDER BY revenue DESC, customer_name) AS INTEGER) AS rank
  FROM (SELECT country, customer_name, CAST(sum(line_amount) AS DECIMAL(28,2)) AS revenue
        FROM ({LINES_SQL}) GROUP BY country, customer_name)
) WHERE rank <= 10
"""

DORMANT_REPS_SQL = with_accepted(f"""
SELECT r.rep_id, r.first_name || ' ' || r.surname AS rep_name, r.hire_date,
       (SELECT max(sale_date) FROM accepted a WHERE a.rep_id = r.rep_id AND a.year < 2025) AS last_sale_date
FROM ({REPS_SQL}) r
WHERE (r.hire_date IS NULL OR r.hire_date <= DATE '2025-12-31')
  AND r.rep_id NOT IN (SELECT rep_id FROM accepted WHERE year = 2025)
""")

PRICE_CHANGE_TIMELINE_SQL = with_accepted("""
SELECT product_name, file_name, ordinal, old_unit_cost, old_currency, unit_cost AS new_unit_cost, currency AS new_currency
FROM (
  SELECT *, lag(unit_cost) OVER w AS old_unit_cost, lag(currency) OVER w AS old_currency,
         row_number() OVER w AS rn
  FROM accepted WINDOW w AS (PARTITION BY product_name ORDER BY file_name, ordinal)
) WHERE rn > 1 AND (old_unit_cost <> unit_cost OR old_currency IS DISTINCT FROM currency)
""")

VALIDATE_TXN_RECORDS_SQL = ACCEPTED_TXN_SQL

EXTEND_PRODUCT_DIM_SQL = with_accepted("""
SELECT product_id, product_name, unit_cost, currency FROM known_products
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM known_products) + row_number() OVER (ORDER BY file_name, ordinal),
       product_name, unit_cost, currency
FROM (SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY file_name, ordinal) AS rn FROM accepted
      WHERE product_name NOT IN (SELECT product_name FROM known_products))
WHERE rn = 1
""")

EXTEND_CUSTOMER_DIM_SQL = with_accepted("""
SELECT customer_id, customer_name, country FROM known_customers
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM known_customers) + row_number() OVER (ORDER BY file_name, ordinal),
       customer_name, country
FROM (SELECT *, row_number() OVER (PARTITION BY customer_name ORDER BY file_name, ordinal) AS rn FROM accepted
      WHERE customer_name NOT IN (SELECT customer_name FROM known_customers))
WHERE rn = 1
""")

REFRESH_YEARS_SQL = f"""
WITH accepted AS ({ACCEPTED_TXN_SQL}),
batch AS (SELECT * FROM accepted WHERE loaded_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
                                   AND loaded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
ext AS (
  SELECT product_id, product_name, unit_cost FROM known_products
  UNION ALL
  SELECT (SELECT coalesce(max(product_id), 0) FROM known_products) + row_number() OVER (ORDER BY file_name, ordinal),
         product_name, unit_cost
  FROM (SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY file_name, ordinal) AS rn FROM batch
        WHERE product_name NOT IN (SELECT product_name FROM known_products))
  WHERE rn = 1)
SELECT CAST(NULL AS BIGINT) AS sale_fact_id,
       CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS INTEGER) AS date_id,
       e.product_id, a.country, CAST(sum(a.qty * e.unit_cost) AS DECIMAL(18,2)) AS total_amount,
       CAST(sum(a.qty) AS BIGINT) AS total_units, CAST(year(sale_date) AS INTEGER) AS year
FROM accepted a JOIN ext e USING (product_name)
WHERE a.loaded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AND a.year IN (SELECT DISTINCT year FROM batch)
GROUP BY sale_date, e.product_id, a.country
"""

PUBLISH_FACTS_BY_YEAR_SQL = f"""
SELECT year, count(*) AS n_rows, true AS published, CAST(NULL AS VARCHAR) AS reason
FROM ({SALES_FACTS_SQL}) GROUP BY year
"""

STREAM_ARRIVAL_LATENESS_SQL = with_accepted("""
SELECT CAST(loaded_at AS DATE) AS arrival_date, count(*) AS n_records,
       count(*) FILTER (WHERE date_diff('day', sale_date, CAST(loaded_at AS DATE)) > 30) AS n_late,
       count(*) FILTER (WHERE date_diff('day', sale_date, CAST(loaded_at AS DATE)) < 0) AS n_future
FROM accepted GROUP BY 1
""")

STREAM_REJECTS_BY_FILE_SQL = with_accepted("""
SELECT r.file_name, min(r.loaded_at) AS loaded_at, count(*) AS n_records,
       count(*) FILTER (WHERE a.ordinal IS NULL) AS n_rejected,
       CAST(count(*) FILTER (WHERE a.ordinal IS NULL) AS DOUBLE) / count(*) AS reject_rate
FROM (SELECT DISTINCT file_name, ordinal, loaded_at FROM txn_records) r
LEFT JOIN accepted a USING (file_name, ordinal)
GROUP BY r.file_name
""")

STREAM_REP_DAILY_TOTALS_SQL = with_accepted("""
SELECT rep_id, sale_date, CAST(sum(qty) AS BIGINT) AS units, count(*) AS n_txns FROM accepted GROUP BY rep_id, sale_date
""")

STREAM_DAILY_SALES_FACTS_SQL = f"""
SELECT CAST(NULL AS BIGINT) AS sale_fact_id, date_id, product_id, country, total_amount, total_units, year
FROM ({SALES_FACTS_SQL})
"""

FACT_REFERENCE_ORPHANS_SQL = f"""
SELECT 'reps_facts' AS table_name, 'rep_id' AS column_name, CAST(rep_id AS VARCHAR) AS value, count(*) AS n_rows
FROM ({REPS_FACTS_SQL}) WHERE rep_id NOT IN (SELECT rep_id FROM ({REPS_SQL}))
GROUP BY rep_id
"""

SERVING_BOUND_VIOLATIONS_SQL = f"""
SELECT 'product_dim' AS table_name, 'product_name' AS column_name, CAST(product_id AS VARCHAR) AS row_key, product_name AS value
FROM ({PRODUCT_DIM_SQL}) WHERE length(product_name) > 255
UNION ALL
SELECT 'product_dim', 'currency', CAST(product_id AS VARCHAR), currency FROM ({PRODUCT_DIM_SQL}) WHERE length(currency) > 3
UNION ALL
SELECT 'sales_facts', 'country', CAST(sale_fact_id AS VARCHAR), country FROM ({SALES_FACTS_SQL}) WHERE length(country) > 255
UNION ALL
SELECT 'sales_facts', 'total_amount', CAST(sale_fact_id AS VARCHAR), CAST(total_amount AS VARCHAR)
FROM ({SALES_FACTS_SQL}) WHERE abs(total_amount) > 99999999.99
UNION ALL
SELECT 'reps_facts', 'rep_name', CAST(fact_id AS VARCHAR), rep_name FROM ({REPS_FACTS_SQL}) WHERE length(rep_name) > 255
UNION ALL
SELECT 'reps_facts', 'total_sales_amount', CAST(fact_id AS VARCHAR), CAST(total_sales_amount AS VARCHAR)
FROM ({REPS_FACTS_SQL}) WHERE abs(total_sales_amount) > 99999999.99
UNION ALL
SELECT 'reps_facts', 'average_sales_amount', CAST(fact_id AS VARCHAR), CAST(average_sales_amount AS VARCHAR)
FROM ({REPS_FACTS_SQL}) WHERE abs(average_sales_amount) > 99999999.99
"""

EXPORT_STAR_JDBC_SQL = f"""
SELECT 'time_dim' AS table_name, count(*) AS row_count FROM ({TIME_DIM_SQL})
UNION ALL SELECT 'product_dim', count(*) FROM ({PRODUCT_DIM_SQL})
UNION ALL SELECT 'country_dim', count(*) FROM ({COUNTRY_DIM_SQL})
UNION ALL SELECT 'sales_facts', count(*) FROM ({SALES_FACTS_SQL})
UNION ALL SELECT 'reps_facts', count(*) FROM ({REPS_FACTS_SQL})
"""

IMPORT_JDBC_TABLE_SQL = "SELECT customer_id, customer_name, country FROM known_customers"
