"""All jobs and reports. Each is a function of ``(spark, data_dir)`` that returns a DataFrame."""

from spendloom.analytics.campaign_series import (
    campaign_calendar_fill,
    campaign_flights,
    campaign_rolling_metrics,
    rolling_active_campaigns,
    spend_anomalies,
)
from spendloom.analytics.campaigns import (
    campaign_name_history,
    spend_concentration,
    top_campaigns_monthly,
)
from spendloom.analytics.channels import (
    channel_period_rollup,
    channel_weekly_trend,
    cost_per_signup,
    weekday_performance,
)
from spendloom.analytics.customers import (
    customer_change_feed,
    customers_as_of,
    customers_current,
    daily_plan_counts,
    plan_transitions,
    signup_cohort_upgrades,
)
from spendloom.analytics.estimates import (
    approx_active_campaigns,
    approx_cpc_quantiles,
    approx_heavy_campaigns,
)
from spendloom.analytics.identity import customer_identity_groups
from spendloom.learning.click_rate import click_rate_prediction
from spendloom.learning.forecast import campaign_spend_forecast
from spendloom.learning.market_mix import market_attribution
from spendloom.learning.media_mix import media_mix_attribution
from spendloom.learning.plan_mix import plan_mix_projection
from spendloom.learning.propensity import upgrade_propensity
from spendloom.learning.response import campaign_response_curves
from spendloom.learning.segments import campaign_segments
from spendloom.plans.audits import (
    customer_table_drift,
    layer_reconciliation,
    load_metrics,
    plan_distribution,
    raw_column_profile,
    reporting_lag,
    restatement_impact,
    watermark_audit,
)
from spendloom.plans.build import warehouse_build
from spendloom.plans.customer_files import customer_upsert_new_columns
from spendloom.plans.customer_tables import (
    customer_history_by_source_time,
    customer_history_with_deletes,
    customer_upsert_latest,
    snap_customers,
    stg_customers,
)
from spendloom.plans.daily import (
    daily_refresh,
    daily_refresh_customers,
    daily_refresh_failures,
    daily_refresh_gate,
    daily_refresh_load_log,
    daily_refresh_restart,
)
from spendloom.plans.deliveries import (
    csv_rejects,
    delivery_diff,
    header_drift,
    missing_deliveries,
)
from spendloom.plans.freshness import (
    freshness_refresh_requests,
    source_freshness,
    tenant_freshness,
)
from spendloom.plans.loads import load_customers, load_google_ads, load_meta_ads
from spendloom.plans.quality import (
    cast_quarantine,
    dq_duplicate_keys,
    dq_negative_spend,
    dq_null_rows,
    dq_orphan_facts,
    dq_unaccepted_values,
    quality_report,
)
from spendloom.plans.repair import fact_backfill, gold_rebuild_with_quarantine
from spendloom.plans.spend_increments import (
    mart_incremental_refresh,
    spend_restatement_merge,
)
from spendloom.plans.spend_tables import (
    agg_channel_performance,
    dim_campaign,
    dim_campaign_latest,
    fct_daily_spend,
    stg_spend,
)
from spendloom.plans.views import (
    conform_customers,
    conform_google_spend,
    conform_meta_spend,
)
from spendloom.plans.watch import warehouse_freshness_watch
from spendloom.streaming.customers import (
    stream_customer_history,
    stream_customer_upsert,
)
from spendloom.streaming.monitors import stream_feed_outages, stream_quality_monitor
from spendloom.streaming.spend import (
    stream_channel_mart,
    stream_file_ingest,
    stream_spend_dedup,
)

__all__ = [
    "daily_refresh",
    "daily_refresh_gate",
    "daily_refresh_failures",
    "daily_refresh_restart",
    "daily_refresh_customers",
    "daily_refresh_load_log",
    "warehouse_freshness_watch",
    "load_meta_ads",
    "load_google_ads",
    "load_customers",
    "csv_rejects",
    "header_drift",
    "missing_deliveries",
    "delivery_diff",
    "conform_meta_spend",
    "conform_google_spend",
    "conform_customers",
    "stg_spend",
    "dim_campaign",
    "dim_campaign_latest",
    "fct_daily_spend",
    "agg_channel_performance",
    "stg_customers",
    "snap_customers",
    "customer_history_with_deletes",
    "customer_history_by_source_time",
    "customer_upsert_latest",
    "customer_upsert_new_columns",
    "warehouse_build",
    "spend_restatement_merge",
    "mart_incremental_refresh",
    "fact_backfill",
    "gold_rebuild_with_quarantine",
    "quality_report",
    "dq_null_rows",
    "dq_duplicate_keys",
    "dq_unaccepted_values",
    "dq_orphan_facts",
    "dq_negative_spend",
    "cast_quarantine",
    "source_freshness",
    "tenant_freshness",
    "freshness_refresh_requests",
    "load_metrics",
    "plan_distribution",
    "raw_column_profile",
    "layer_reconciliation",
    "restatement_impact",
    "reporting_lag",
    "watermark_audit",
    "customer_table_drift",
    "campaign_rolling_metrics",
    "rolling_active_campaigns",
    "campaign_calendar_fill",
    "campaign_flights",
    "spend_anomalies",
    "top_campaigns_monthly",
    "spend_concentration",
    "campaign_name_history",
    "channel_period_rollup",
    "channel_weekly_trend",
    "weekday_performance",
    "cost_per_signup",
    "customers_current",
    "customers_as_of",
    "customer_change_feed",
    "plan_transitions",
    "daily_plan_counts",
    "signup_cohort_upgrades",
    "approx_active_campaigns",
    "approx_cpc_quantiles",
    "approx_heavy_campaigns",
    "customer_identity_groups",
    "stream_customer_upsert",
    "stream_customer_history",
    "stream_quality_monitor",
    "stream_feed_outages",
    "stream_file_ingest",
    "stream_spend_dedup",
    "stream_channel_mart",
    "click_rate_prediction",
    "campaign_spend_forecast",
    "media_mix_attribution",
    "market_attribution",
    "plan_mix_projection",
    "upgrade_propensity",
    "campaign_response_curves",
    "campaign_segments",
]
