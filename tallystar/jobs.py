"""Registry of batch jobs exposed by the CLI. Each takes a SparkSession and the input folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallystar.baskets import affinity, bundles, centrality
from tallystar.deliveries import consolidated, ingest, inventory, refresh, targets
from tallystar.estimates import sampling, sketches
from tallystar.history import customers as customer_history
from tallystar.history import products as product_history
from tallystar.incremental import (
    backfill,
    erasure,
    late_customers,
    live_summary,
    merge,
    star,
)
from tallystar.models import (
    churn,
    clusters,
    demand,
    discounts,
    recommendations,
    segments,
)
from tallystar.plans import audit, star_schema, surrogate_keys
from tallystar.quality import (
    duplicates,
    feeds,
    labels,
    profile,
    reconciliation,
    validation,
)
from tallystar.reports import (
    change_drivers,
    cube,
    customers,
    pricing,
    products,
    representatives,
    returns,
    revenue,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        star_schema.fact_orders,
        star_schema.fact_orders_with_options,
        star_schema.dim_customers,
        star_schema.dim_products,
        star_schema.summary_by_region,
        star_schema.summary_by_product,
        star_schema.summary_by_rep,
        audit.table_audit,
        surrogate_keys.star_surrogate_keys,
        inventory.csv_folder_catalog,
        inventory.csv_schema_inference,
        inventory.delivery_input_check,
        ingest.csv_sales_ingest,
        refresh.delivery_folder_refresh,
        consolidated.consolidated_refresh,
        targets.branch_target_gap,
        validation.sales_validation,
        validation.sales_dedupe,
        validation.price_outliers,
        reconciliation.join_key_audit,
        reconciliation.summary_reconciliation,
        profile.source_column_profile,
        profile.parse_dates_by_format,
        duplicates.customer_duplicate_pairs,
        duplicates.customer_identity_clusters,
        labels.summary_label_variants,
        feeds.feed_completeness,
        merge.fact_orders_upsert,
        merge.dim_customers_upsert,
        live_summary.summary_region_incremental,
        star.star_incremental_refresh,
        erasure.customer_contact_erasure,
        backfill.fact_month_backfill,
        late_customers.late_customer_repair,
        customer_history.dim_customers_history,
        customer_history.segment_at_order_time,
        product_history.product_extract_diff,
        product_history.product_price_history,
        product_history.profit_at_historical_cost,
        cube.slicer_cube,
        revenue.monthly_revenue_growth,
        revenue.daily_revenue_anomalies,
        revenue.price_volume_bridge,
        change_drivers.revenue_change_drivers,
        pricing.discount_band_profit,
        pricing.price_waterfall,
        pricing.margin_percentiles,
        products.top_products_by_region,
        products.product_abc_classes,
        products.stock_cover,
        products.launch_ramp,
        representatives.rep_leaderboard,
        customers.customer_rfm_scores,
        customers.cohort_retention,
        customers.customer_revenue_movement,
        customers.credit_limit_breaches,
        customers.reorder_intervals,
        returns.return_coverage,
        affinity.product_affinity,
        centrality.product_anchor_rank,
        bundles.frequent_product_bundles,
        sketches.approx_distinct_customers,
        sketches.approx_revenue_percentiles,
        sketches.approx_heavy_keys,
        sampling.bi_sample_extract,
        clusters.customer_behaviour_clusters,
        churn.churn_scores,
        demand.demand_forecast,
        recommendations.product_recommendations,
        segments.missing_segment_prediction,
        discounts.discount_response,
    )
}
