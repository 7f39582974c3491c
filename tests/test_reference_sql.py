"""Each job equals its reference SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from salesmart.plans import entrypoints as ep
from salesmart.plans import records_sql as rs
from salesmart.plans import star_sql as ss
from salesmart.sources import xml_files_sql as xs
from tests.compare import assert_same_rows
from tests.conftest import sf_dir

CASES = {
    "validate_txn_records": (ep.validate_txn_records, rs.VALIDATE_TXN_RECORDS_SQL),
    "build_reps": (ep.build_reps, rs.REPS_SQL),
    "build_products": (ep.build_products, rs.PRODUCTS_SQL),
    "build_customers": (ep.build_customers, rs.CUSTOMERS_SQL),
    "build_sales": (ep.build_sales, rs.SALES_SQL),
    "build_time_dim": (ep.build_time_dim, rs.TIME_DIM_SQL),
    "build_product_dim": (ep.build_product_dim, rs.PRODUCT_DIM_SQL),
    "build_country_dim": (ep.build_country_dim, rs.COUNTRY_DIM_SQL),
    "build_sales_facts": (ep.build_sales_facts, rs.SALES_FACTS_SQL),
    "build_reps_facts": (ep.build_reps_facts, rs.REPS_FACTS_SQL),
    "partition_row_counts": (ep.partition_row_counts, rs.PARTITION_ROW_COUNTS_SQL),
    "currency_mix_by_year": (ep.currency_mix_by_year, rs.CURRENCY_MIX_BY_YEAR_SQL),
    "customer_country_conflicts": (ep.customer_country_conflicts, rs.CUSTOMER_COUNTRY_CONFLICTS_SQL),
    "product_price_conflicts": (ep.product_price_conflicts, rs.PRODUCT_PRICE_CONFLICTS_SQL),
    "late_arrivals_by_year": (ep.late_arrivals_by_year, rs.LATE_ARRIVALS_BY_YEAR_SQL),
    "duplicate_txn_ids": (ep.duplicate_txn_ids, rs.DUPLICATE_TXN_IDS_SQL),
    "duplicate_rep_ids": (ep.duplicate_rep_ids, rs.DUPLICATE_REP_IDS_SQL),
    "null_profile_txn": (ep.null_profile_txn, rs.NULL_PROFILE_TXN_SQL),
    "orphan_rep_sales": (ep.orphan_rep_sales, rs.ORPHAN_REP_SALES_SQL),
    "sales_line_amounts": (ep.sales_line_amounts, rs.SALES_LINE_AMOUNTS_SQL),
    "sales_with_rep_names": (ep.sales_with_rep_names, rs.SALES_WITH_REP_NAMES_SQL),
    "customer_first_purchase_cohorts": (ep.customer_first_purchase_cohorts, rs.CUSTOMER_FIRST_PURCHASE_COHORTS_SQL),
    "rep_customer_reach": (ep.rep_customer_reach, rs.REP_CUSTOMER_REACH_SQL),
    "top_customers_by_country": (ep.top_customers_by_country, rs.TOP_CUSTOMERS_BY_COUNTRY_SQL),
    "dormant_reps": (ep.dormant_reps, rs.DORMANT_REPS_SQL),
    "price_change_timeline": (ep.price_change_timeline, rs.PRICE_CHANGE_TIMELINE_SQL),
    "product_quarterly_revenue": (ep.product_quarterly_revenue, ss.PRODUCT_QUARTERLY_REVENUE_SQL),
    "top_rep_of_year": (ep.top_rep_of_year, ss.TOP_REP_OF_YEAR_SQL),
    "units_by_product_country_year": (ep.units_by_product_country_year, ss.UNITS_BY_PRODUCT_COUNTRY_YEAR_SQL),
    "top_products": (ep.top_products, ss.TOP_PRODUCTS_SQL),
    "product_quarter_summary": (ep.product_quarter_summary, ss.PRODUCT_QUARTER_SUMMARY_SQL),
    "product_country_revenue": (ep.product_country_revenue, ss.PRODUCT_COUNTRY_REVENUE_SQL),
    "country_quarter_revenue": (ep.country_quarter_revenue, ss.COUNTRY_QUARTER_REVENUE_SQL),
    "rep_quarterly_average": (ep.rep_quarterly_average, ss.REP_QUARTERLY_AVERAGE_SQL),
    "revenue_rollup": (ep.revenue_rollup, ss.REVENUE_ROLLUP_SQL),
    "territory_year_revenue": (ep.territory_year_revenue, ss.TERRITORY_YEAR_REVENUE_SQL),
    "rep_commission_cost": (ep.rep_commission_cost, ss.REP_COMMISSION_COST_SQL),
    "product_year_growth": (ep.product_year_growth, ss.PRODUCT_YEAR_GROWTH_SQL),
    "rep_rank_by_quarter": (ep.rep_rank_by_quarter, ss.REP_RANK_BY_QUARTER_SQL),
    "running_product_revenue": (ep.running_product_revenue, ss.RUNNING_PRODUCT_REVENUE_SQL),
    "product_share_of_country": (ep.product_share_of_country, ss.PRODUCT_SHARE_OF_COUNTRY_SQL),
    "forecast_product_revenue": (ep.forecast_product_revenue, ss.FORECAST_PRODUCT_REVENUE_SQL),
    "extend_product_dim": (ep.extend_product_dim, rs.EXTEND_PRODUCT_DIM_SQL),
    "extend_customer_dim": (ep.extend_customer_dim, rs.EXTEND_CUSTOMER_DIM_SQL),
    "refresh_years": (ep.refresh_years, rs.REFRESH_YEARS_SQL),
    "reprice_facts": (ep.reprice_facts, rs.REPRICED_FACTS_SQL),
    "withdraw_files": (ep.withdraw_files, rs.WITHDRAWN_FILES_SQL),
    "billed_vs_booked_revenue": (ep.billed_vs_booked_revenue, rs.BILLED_VS_BOOKED_SQL),
    "revenue_bridge_by_country": (ep.revenue_bridge_by_country, rs.REVENUE_BRIDGE_SQL),
    "publish_facts_by_year": (ep.publish_facts_by_year, rs.PUBLISH_FACTS_BY_YEAR_SQL),
    "build_warehouse": (ep.build_warehouse, rs.SALES_FACTS_SQL),
    "fact_reference_orphans": (ep.fact_reference_orphans, rs.FACT_REFERENCE_ORPHANS_SQL),
    "serving_bound_violations": (ep.serving_bound_violations, rs.SERVING_BOUND_VIOLATIONS_SQL),
    "export_star_jdbc": (ep.export_star_jdbc, rs.EXPORT_STAR_JDBC_SQL),
    "import_jdbc_table": (ep.import_jdbc_table, rs.IMPORT_JDBC_TABLE_SQL),
    "xml_file_manifest": (ep.xml_file_manifest, xs.XML_FILE_MANIFEST_SQL),
    "route_files": (ep.route_files, xs.ROUTE_FILES_SQL),
}

# Jobs that rebuild the whole warehouse are compared on one table only, to keep the suite short.
HEAVY = {"build_warehouse", "fact_reference_orphans", "serving_bound_violations", "export_star_jdbc"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, name, folder):
    if name in HEAVY and folder != "sf0.01":
        pytest.skip("whole-warehouse job checked on sf0.01 only")
    job, sql = CASES[name]
    path = sf_dir(folder)
    expected = duck(path).execute(sql).to_arrow_table().to_pandas()
    assert_same_rows(job(spark, path), expected)
