"""Point-of-sale jobs against SQL statements of what they return on the sf0.01 and odd tables."""

import pytest

from rowsmith.plans import feeds, feeds_sql
from rowsmith.plans import sales as S
from rowsmith.plans import sales_sql as Q
from tests.conftest import assert_same, duck

CASES = {
    "purchase_log_ingest": (S.purchase_log_ingest_query, Q.PURCHASE_LOG_INGEST_SQL),
    "purchase_quarantine": (S.purchase_quarantine_query, Q.PURCHASE_QUARANTINE_SQL),
    "sales_cleanup": (S.sales_cleanup_query, Q.SALES_CLEANUP_SQL),
    "seller_tiers": (S.seller_tiers_query, Q.SELLER_TIERS_SQL),
    "top_sellers_on_offer": (S.top_sellers_on_offer_query, Q.TOP_SELLERS_ON_OFFER_SQL),
    "hourly_sales": (S.hourly_sales_query, Q.HOURLY_SALES_SQL),
    "daily_product_sales": (S.daily_product_sales_query, Q.DAILY_PRODUCT_SALES_SQL),
    "product_sales_summary": (S.product_sales_summary_query, Q.PRODUCT_SALES_SUMMARY_SQL),
    "store_daily_sales": (S.store_daily_sales_query, Q.STORE_DAILY_SALES_SQL),
    "hourly_revenue": (S.hourly_revenue_query, Q.HOURLY_REVENUE_SQL),
    "hour_of_day_profile": (S.hour_of_day_profile_query, Q.HOUR_OF_DAY_PROFILE_SQL),
    "product_hourly_sliding_counts": (S.product_hourly_sliding_counts_query, Q.PRODUCT_HOURLY_SLIDING_COUNTS_SQL),
    "daily_top_products": (S.daily_top_products_query, Q.DAILY_TOP_PRODUCTS_SQL),
    "top_bottom_products": (S.top_bottom_products_query, Q.TOP_BOTTOM_PRODUCTS_SQL),
    "product_running_revenue": (S.product_running_revenue_query, Q.PRODUCT_RUNNING_REVENUE_SQL),
    "product_abc_classes": (S.product_abc_classes_query, Q.PRODUCT_ABC_CLASSES_SQL),
    "store_feed_gaps": (feeds.store_feed_gaps_query, feeds_sql.STORE_FEED_GAPS_SQL),
    "untimed_sales_recovery": (feeds.untimed_sales_recovery_query, feeds_sql.UNTIMED_SALES_RECOVERY_SQL),
    "sales_feeds_reconciliation": (feeds.sales_feeds_reconciliation_query, feeds_sql.SALES_FEEDS_RECONCILIATION_SQL),
    "product_sale_lists": (S.product_sale_lists_query, Q.PRODUCT_SALE_LISTS_SQL),
    "product_name_variants": (S.product_name_variants_query, Q.PRODUCT_NAME_VARIANTS_SQL),
    "duplicate_sale_lines": (S.duplicate_sale_lines_query, Q.DUPLICATE_SALE_LINES_SQL),
    "product_price_changes": (S.product_price_changes_query, Q.PRODUCT_PRICE_CHANGES_SQL),
    "product_sale_sessions": (S.product_sale_sessions_query, Q.PRODUCT_SALE_SESSIONS_SQL),
    "late_arrivals": (S.late_arrivals_query, Q.LATE_ARRIVALS_SQL),
    "late_arrivals_by_store": (S.late_arrivals_by_store_query, Q.LATE_ARRIVALS_BY_STORE_SQL),
    "offer_type_performance": (S.offer_type_performance_query, Q.OFFER_TYPE_PERFORMANCE_SQL),
    "sales_without_offer": (S.sales_without_offer_query, Q.SALES_WITHOUT_OFFER_SQL),
    "offers_without_sales": (S.offers_without_sales_query, Q.OFFERS_WITHOUT_SALES_SQL),
    "offer_list_check": (S.offer_list_check_query, Q.OFFER_LIST_CHECK_SQL),
    "offer_value_bands": (S.offer_value_bands_query, Q.OFFER_VALUE_BANDS_SQL),
    "feed_file_summary": (S.feed_file_summary_query, Q.FEED_FILE_SUMMARY_SQL),
    "heavy_hitter_products": (S.heavy_hitter_products_query, Q.HEAVY_HITTER_PRODUCTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, name, folder):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    fn, sql = CASES[name]
    assert_same(fn(spark, data_dir), duck(data_dir), sql)
