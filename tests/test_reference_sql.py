"""Every query with reference SQL returns exactly what DuckDB returns for it."""

import pytest

from orderlens.plans import (
    accounts,
    baskets,
    breakdowns,
    build,
    campaigns,
    cube,
    customers,
    history,
    planning,
    privacy,
    quality,
    recommendations,
    reconciliation,
    reports,
    rfm,
    trends,
    warehouse,
)
from orderlens.streaming import feed
from tests.oracle import assert_same

CASES = [
    (warehouse.order_totals_job, warehouse.ORDER_TOTALS_SQL),
    (warehouse.fact_orders_job, warehouse.FACT_ORDERS_SQL),
    (warehouse.warehouse_kpis_job, warehouse.WAREHOUSE_KPIS_SQL),
    (warehouse.customer_metrics_job, warehouse.CUSTOMER_METRICS_SQL),
    (warehouse.product_sales_job, warehouse.PRODUCT_SALES_SQL),
    (warehouse.dim_products_job, warehouse.DIM_PRODUCTS_SQL),
    (rfm.customer_ranks_job, rfm.CUSTOMER_RANKS_ONLY_SQL),
    (rfm.rfm_scores_job, rfm.RFM_SCORES_SQL),
    (rfm.dim_customers_job, rfm.DIM_CUSTOMERS_SQL),
    (rfm.segment_distribution_job, rfm.SEGMENT_DISTRIBUTION_SQL),
    (rfm.segment_profile_job, rfm.SEGMENT_PROFILE_SQL),
    (rfm.rfm_cell_counts_job, rfm.RFM_CELL_COUNTS_SQL),
    (rfm.segment_tier_matrix_job, rfm.SEGMENT_TIER_MATRIX_SQL),
    (rfm.top_customers_job, rfm.TOP_CUSTOMERS_SQL),
    (reports.filter_domain_job, reports.FILTER_DOMAIN_SQL),
    (reports.filtered_orders_job, reports.FILTERED_ORDERS_SQL),
    (reports.filtered_kpis_job, reports.FILTERED_KPIS_SQL),
    (reports.orders_by_status_job, reports.ORDERS_BY_STATUS_SQL),
    (reports.revenue_by_payment_job, reports.REVENUE_BY_PAYMENT_SQL),
    (reports.daily_revenue_job, reports.DAILY_REVENUE_SQL),
    (reports.top_products_job, reports.TOP_PRODUCTS_SQL),
    (reports.recent_orders_job, reports.RECENT_ORDERS_SQL),
    (quality.dedup_orders_job, quality.DEDUP_ORDERS_SQL),
    (quality.orphan_order_lines_job, quality.ORPHAN_ORDER_LINES_SQL),
    (quality.orders_without_lines_job, quality.ORDERS_WITHOUT_LINES_SQL),
    (quality.customers_without_orders_job, quality.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (quality.unsold_products_job, quality.UNSOLD_PRODUCTS_SQL),
    (quality.duplicate_emails_job, quality.DUPLICATE_EMAILS_SQL),
    (quality.price_drift_by_product_job, quality.PRICE_DRIFT_BY_PRODUCT_SQL),
    (quality.unknown_customer_orders_job, quality.UNKNOWN_CUSTOMER_ORDERS_SQL),
    (quality.future_dated_orders_job, quality.FUTURE_DATED_ORDERS_SQL),
    (quality.line_pricing_job, quality.LINE_PRICING_SQL),
    (quality.source_validation_job, quality.SOURCE_VALIDATION_SQL),
    (breakdowns.category_revenue_job, breakdowns.CATEGORY_REVENUE_SQL),
    (breakdowns.category_monthly_revenue_job, breakdowns.CATEGORY_MONTHLY_REVENUE_SQL),
    (breakdowns.cancellation_rate_by_category_job, breakdowns.CANCELLATION_RATE_BY_CATEGORY_SQL),
    (breakdowns.monthly_revenue_by_status_job, breakdowns.MONTHLY_REVENUE_BY_STATUS_SQL),
    (breakdowns.payment_status_matrix_job, breakdowns.PAYMENT_STATUS_MATRIX_SQL),
    (breakdowns.revenue_by_state_job, breakdowns.REVENUE_BY_STATE_SQL),
    (breakdowns.cumulative_daily_revenue_job, breakdowns.CUMULATIVE_DAILY_REVENUE_SQL),
    (breakdowns.moving_avg_revenue_7d_job, breakdowns.MOVING_AVG_REVENUE_7D_SQL),
    (breakdowns.top_products_per_category_job, breakdowns.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (breakdowns.discount_by_category_job, breakdowns.DISCOUNT_BY_CATEGORY_SQL),
    (breakdowns.supplier_profitability_job, breakdowns.SUPPLIER_PROFITABILITY_SQL),
    (breakdowns.inventory_value_by_category_job, breakdowns.INVENTORY_VALUE_BY_CATEGORY_SQL),
    (customers.repeat_purchase_rate_job, customers.REPEAT_PURCHASE_RATE_SQL),
    (customers.inter_order_gap_job, customers.INTER_ORDER_GAP_SQL),
    (customers.cohort_retention_job, customers.COHORT_RETENTION_SQL),
    (customers.basket_size_distribution_job, customers.BASKET_SIZE_DISTRIBUTION_SQL),
    (customers.revenue_pareto_job, customers.REVENUE_PARETO_SQL),
    (customers.new_customers_by_month_job, customers.NEW_CUSTOMERS_BY_MONTH_SQL),
    (history.rfm_monthly_history_job, history.RFM_MONTHLY_HISTORY_SQL),
    (history.segment_migration_job, history.SEGMENT_MIGRATION_SQL),
    (baskets.product_pair_counts_job, baskets.PRODUCT_PAIR_COUNTS_SQL),
    (build.build_warehouse_job, build.BUILD_WAREHOUSE_SQL),
    (build.load_counts_job, build.LOAD_COUNTS_SQL),
    (build.csv_snapshot_job, build.CSV_SNAPSHOT_SQL),
    (build.filtered_export_job, reports.FILTERED_ORDERS_SQL),
    (feed.feed_dedup_job, feed.FEED_DEDUP_SQL),
    (feed.order_status_current_job, feed.ORDER_STATUS_CURRENT_SQL),
    (feed.status_funnel_job, feed.STATUS_FUNNEL_SQL),
    (feed.fulfillment_times_job, feed.FULFILLMENT_TIMES_SQL),
    (feed.feed_unknown_orders_job, feed.FEED_UNKNOWN_ORDERS_SQL),
    (feed.status_change_counts_hourly_job, feed.STATUS_CHANGE_COUNTS_HOURLY_SQL),
    (feed.late_event_report_job, feed.LATE_EVENT_REPORT_SQL),
    (feed.fact_orders_status_merge_job, feed.FACT_ORDERS_STATUS_MERGE_SQL),
    (feed.status_snapshot_disagreement_job, feed.STATUS_SNAPSHOT_DISAGREEMENT_SQL),
    (feed.status_transition_counts_job, feed.STATUS_TRANSITION_COUNTS_SQL),
    (baskets.product_affinity_lift_job, baskets.PRODUCT_AFFINITY_LIFT_SQL),
    (rfm.segment_payment_mix_job, rfm.SEGMENT_PAYMENT_MIX_SQL),
    (warehouse.fact_order_lines_job, warehouse.FACT_ORDER_LINES_SQL),
    (accounts.customer_account_groups_job, accounts.CUSTOMER_ACCOUNT_GROUPS_SQL),
    (planning.customer_lifetime_value_job, planning.CUSTOMER_LIFETIME_VALUE_SQL),
    (planning.reorder_plan_job, planning.REORDER_PLAN_SQL),
    (recommendations.product_recommendations_job, recommendations.PRODUCT_RECOMMENDATIONS_SQL),
    (reconciliation.revenue_reconciliation_job, reconciliation.REVENUE_RECONCILIATION_SQL),
    (trends.weekly_revenue_yoy_job, trends.WEEKLY_REVENUE_YOY_SQL),
    (trends.order_backlog_daily_job, trends.ORDER_BACKLOG_DAILY_SQL),
    (cube.sales_cube_job, cube.SALES_CUBE_SQL),
    (privacy.personal_data_retention_job, privacy.PERSONAL_DATA_RETENTION_SQL),
    (campaigns.campaign_contacts_job, campaigns.CAMPAIGN_CONTACTS_SQL),
    (history.dim_customers_history_job, history.DIM_CUSTOMERS_HISTORY_SQL),
    (customers.time_to_next_order_job, customers.TIME_TO_NEXT_ORDER_SQL),
    (planning.product_stock_classes_job, planning.PRODUCT_STOCK_CLASSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf0001, job, sql):
    assert_same(job(spark, sf0001), sql, sf0001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)
