"""Reference SQL (DuckDB dialect) stating what the star-schema reports return.

``STAR_SQL`` is the sales facts joined to the date and product dimensions;
``REPS_STAR_SQL`` the rep facts joined to the date dimension.  Report
parameters are the defaults of the report jobs.
"""

from salesmart.plans.records_sql import (
    PRODUCT_DIM_SQL,
    REPS_FACTS_SQL,
    REPS_SQL,
    SALES_FACTS_SQL,
    TIME_DIM_SQL,
    _mean_cents_sql,
)

STAR_SQL = f"""
SELECT f.*, t.quarter, p.product_name
FROM ({SALES_FACTS_SQL}) f JOIN ({TIME_DIM_SQL}) t USING (date_id, year) JOIN ({PRODUCT_DIM_SQL}) p USING (product_id)
"""

REPS_STAR_SQL = f"""
SELECT f.*, t.quarter FROM ({REPS_FACTS_SQL}) f JOIN ({TIME_DIM_SQL}) t USING (date_id, year)
"""


def _star(body: str) -> str:
    return f"WITH star AS ({STAR_SQL})\n{body}"


def _reps_star(body: str) -> str:
    return f"WITH rstar AS ({REPS_STAR_SQL})\n{body}"


PRODUCT_QUARTERLY_REVENUE_SQL = _star("""
SELECT quarter, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount_sold
FROM star WHERE product_name = 'Ulolistat' AND year = 2023 GROUP BY quarter ORDER BY quarter
""")

TOP_REP_OF_YEAR_SQL = _reps_star("""
SELECT rep_name, CAST(sum(total_sales_amount) AS DECIMAL(28,2)) AS total_sales
FROM rstar WHERE year = 2023 GROUP BY rep_name ORDER BY total_sales DESC, rep_name ASC NULLS LAST LIMIT 1
""")

UNITS_BY_PRODUCT_COUNTRY_YEAR_SQL = _star("""
SELECT CAST(sum(total_units) AS BIGINT) AS total_units_sold
FROM star WHERE product_name = 'Ulolistat' AND country = 'USA' AND year = 2023
""")

TOP_PRODUCTS_SQL = _star("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_name) AS INTEGER) AS rank, product_name, revenue
FROM (SELECT product_name, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue FROM star GROUP BY product_name)
ORDER BY rank LIMIT 5
""")

PRODUCT_QUARTER_SUMMARY_SQL = _star("""
SELECT product_name, year, quarter, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(total_units) AS BIGINT) AS units
FROM star GROUP BY product_name, year, quarter
""")

PRODUCT_COUNTRY_REVENUE_SQL = _star("""
SELECT product_name, country, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue FROM star GROUP BY product_name, country
""")

COUNTRY_QUARTER_REVENUE_SQL = _star("""
SELECT country, year, quarter, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(total_units) AS BIGINT) AS units
FROM star GROUP BY country, year, quarter
""")

REP_QUARTERLY_AVERAGE_SQL = _reps_star(f"""
SELECT rep_id, rep_name, year, quarter,
       CAST({_mean_cents_sql('sum(total_sales_amount)', 'sum(txn_count)')} AS DECIMAL(18,2)) AS avg_per_txn,
       CAST({_mean_cents_sql('sum(total_sales_amount)', 'count(*)')} AS DECIMAL(18,2)) AS avg_per_day,
       CAST({_mean_cents_sql('sum(average_sales_amount)', 'count(*)')} AS DECIMAL(18,2)) AS avg_of_daily_avg
FROM rstar GROUP BY rep_id, rep_name, year, quarter
""")

REVENUE_ROLLUP_SQL = _star("""
SELECT 'country' AS level, year, quarter, country, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(total_units) AS BIGINT) AS units FROM star GROUP BY year, quarter, country
UNION ALL
SELECT 'quarter', year, quarter, NULL, CAST(sum(total_amount) AS DECIMAL(28,2)), CAST(sum(total_units) AS BIGINT)
FROM star GROUP BY year, quarter
UNION ALL
SELECT 'year', year, NULL, NULL, CAST(sum(total_amount) AS DECIMAL(28,2)), CAST(sum(total_units) AS BIGINT)
FROM star GROUP BY year
UNION ALL
SELECT 'all', NULL, NULL, NULL, CAST(sum(total_amount) AS DECIMAL(28,2)), CAST(sum(total_units) AS BIGINT) FROM star
""")

REP_COMMISSION_COST_SQL = _reps_star(f"""
SELECT q.rep_id, q.rep_name, q.year, q.quarter, q.sales_amount, r.commission AS commission_rate,
       CAST(q.sales_amount * CAST(r.commission AS DECIMAL(10,6)) AS DECIMAL(20,2)) AS commission
FROM (SELECT rep_id, rep_name, year, quarter, CAST(sum(total_sales_amount) AS DECIMAL(20,2)) AS sales_amount
      FROM rstar GROUP BY rep_id, rep_name, year, quarter) q
LEFT JOIN ({REPS_SQL}) r USING (rep_id)
""")

TERRITORY_YEAR_REVENUE_SQL = _reps_star(f"""
SELECT r.territory, f.year, CAST(sum(total_sales_amount) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT f.rep_id) AS n_reps, CAST(sum(txn_count) AS BIGINT) AS n_txns
FROM rstar f LEFT JOIN ({REPS_SQL}) r USING (rep_id) GROUP BY r.territory, f.year
""")

PRODUCT_YEAR_GROWTH_SQL = _star("""
SELECT a.product_name, a.year, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 END AS growth
FROM (SELECT product_name, year, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue FROM star GROUP BY 1, 2) a
LEFT JOIN (SELECT product_name, year, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue FROM star GROUP BY 1, 2) b
  ON a.product_name = b.product_name AND b.year = a.year - 1
""")

REP_RANK_BY_QUARTER_SQL = _reps_star("""
SELECT year, quarter, rep_id, rep_name, total,
       CAST(rank() OVER (PARTITION BY year, quarter ORDER BY total DESC) AS INTEGER) AS sales_rank
FROM (SELECT year, quarter, rep_id, rep_name, CAST(sum(total_sales_amount) AS DECIMAL(28,2)) AS total
      FROM rstar GROUP BY year, quarter, rep_id, rep_name)
""")

RUNNING_PRODUCT_REVENUE_SQL = _star("""
SELECT product_id, date_id, day_revenue,
       CAST(sum(day_revenue) OVER (PARTITION BY product_id ORDER BY date_id) AS DECIMAL(38,2)) AS cumulative_revenue
FROM (SELECT product_id, date_id, CAST(sum(total_amount) AS DECIMAL(28,2)) AS day_revenue FROM star GROUP BY 1, 2)
""")

PRODUCT_SHARE_OF_COUNTRY_SQL = _star("""
SELECT country, product_name, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY country) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY country) AS DOUBLE) END AS share
FROM (SELECT country, product_name, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue FROM star GROUP BY 1, 2)
""")

FORECAST_PRODUCT_REVENUE_SQL = _star("""
SELECT product_name, CAST((t_last + 1) // 4 AS INTEGER) AS next_year, CAST((t_last + 1) % 4 + 1 AS INTEGER) AS next_quarter,
       slope, y_mean + slope * (t_last + 1 - t_mean) AS forecast
FROM (
  SELECT product_name, count(*) AS n, covar_pop(t, y) / var_pop(t) AS slope, avg(t) AS t_mean, avg(y) AS y_mean,
         CAST(max(t) AS BIGINT) AS t_last
  FROM (SELECT product_name, year * 4 + quarter - 1 AS t, CAST(sum(total_amount) AS DOUBLE) AS y
        FROM star GROUP BY product_name, year, quarter)
  GROUP BY product_name
) WHERE n >= 4
""")
