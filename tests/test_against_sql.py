"""Check every job and analysis with an exact result against its reference SQL on edge-case tables."""

import pytest

from tests.compare import assert_matches_sql
from tillstream.analytics import (
    billing,
    card_signals,
    fraud,
    merchants,
    networks,
    recovery,
    spend,
)
from tillstream.analytics import expected_sql as analytics_sql
from tillstream.jobs import (
    archive,
    backfill,
    capture,
    chain,
    clean,
    compaction,
    consumers,
    deduplicate,
    delimited,
    fraud_feed,
    load,
    merchant_extract,
    publish,
    rates,
    repair,
    routing,
    topic_reset,
    typed_table,
    unify,
)
from tillstream.jobs import expected_sql as jobs_sql
from tillstream.monitors import after_fraud, alerts, lost_offsets, new_merchants, totals
from tillstream.monitors import expected_sql as monitors_sql
from tillstream.quality import expected_sql as quality_sql
from tillstream.quality import exports, key_drift, profile, reconcile, report_folder
from tillstream.steps import expected_sql as steps_sql
from tillstream.steps import outputs, transforms

EXPECTED_SQL = {
    publish.publish_transactions: jobs_sql.PUBLISHED_EXPORTS_SQL,
    publish.publish_table_in_dialect: jobs_sql.PUBLISHED_TABLE_SQL,
    clean.clean_transactions_stream: jobs_sql.STREAMED_REPORT_SQL,
    clean.clean_transactions_partitioned: jobs_sql.STREAMED_REPORT_SQL,
    clean.clean_transactions_restart: jobs_sql.REPORT_BY_RUN_SQL,
    clean.report_keep_unlabelled: jobs_sql.REPORT_WITH_UNLABELLED_SQL,
    clean.convert_amounts_exact: jobs_sql.EXACT_AMOUNTS_SQL,
    topic_reset.resume_after_topic_reset: jobs_sql.REPORT_ACROSS_RESET_SQL,
    consumers.consumers_side_by_side: jobs_sql.CONSUMER_LAGS_SQL,
    publish.publish_delivery_report: jobs_sql.DELIVERIES_SQL,
    repair.repair_report_table: jobs_sql.REPAIRED_TABLE_SQL,
    rates.stream_daily_rate_conversion: jobs_sql.DAILY_CONVERSIONS_SQL,
    recovery.failed_payment_recovery: analytics_sql.PAYMENT_RECOVERY_SQL,
    load.load_report_table: jobs_sql.LOADED_REPORT_SQL,
    load.load_report_period: jobs_sql.LOADED_PERIODS_SQL,
    load.load_report_increments: jobs_sql.LOADED_INCREMENTS_SQL,
    load.report_month_all_years: jobs_sql.SEPTEMBERS_SQL,
    load.preview_report: jobs_sql.REPORT_PREVIEW_SQL,
    chain.exports_to_report_table: jobs_sql.LOADED_EXPORTS_SQL,
    merchant_extract.merchant_extract_stream: jobs_sql.MERCHANT_EXTRACT_SQL,
    merchant_extract.merchant_extract_by_year: jobs_sql.MERCHANT_EXTRACT_SQL,
    archive.archive_raw_messages: jobs_sql.ARCHIVE_LINES_SQL,
    backfill.backfill_report_from_archive: jobs_sql.REBUILT_REPORT_SQL,
    delimited.delimited_non_fraud_stream: jobs_sql.NON_FRAUD_RECORDS_SQL,
    fraud_feed.fraud_feed_stream: jobs_sql.FRAUD_FEED_SQL,
    compaction.compact_feed_files: jobs_sql.COMPACT_FEED_SQL,
    compaction.compact_report_folder: jobs_sql.COMPACT_REPORT_SQL,
    capture.stamp_job_start: jobs_sql.STAMPED_MESSAGES_SQL,
    capture.stream_new_messages_only: jobs_sql.MESSAGES_AFTER_BACKLOG_SQL,
    routing.route_by_fraud_flag: jobs_sql.ROUTES_SQL,
    routing.quarantine_bad_messages: jobs_sql.QUARANTINE_SQL,
    unify.unify_message_formats: jobs_sql.UNIFIED_MESSAGES_SQL,
    deduplicate.stream_drop_republished: jobs_sql.DISTINCT_TRANSACTIONS_SQL,
    typed_table.typed_transactions: jobs_sql.TYPED_TRANSACTIONS_SQL,
    totals.stream_daily_totals_upsert: monitors_sql.DAILY_TOTALS_SQL,
    totals.stream_card_latest_upsert: monitors_sql.LATEST_PER_CARD_SQL,
    totals.stream_arrival_delays: monitors_sql.ARRIVAL_DELAYS_SQL,
    totals.stream_reopened_periods: monitors_sql.REOPENED_PERIODS_SQL,
    alerts.stream_card_bursts: monitors_sql.CARD_BURSTS_SQL,
    alerts.stream_fraud_episodes: monitors_sql.FRAUD_EPISODES_SQL,
    after_fraud.stream_charges_after_fraud: monitors_sql.CHARGES_AFTER_FRAUD_SQL,
    new_merchants.stream_first_time_merchants: monitors_sql.FIRST_VISITS_SQL,
    lost_offsets.stream_past_lost_offsets: monitors_sql.OFFSET_GAPS_SQL,
    exports.validate_export_files: quality_sql.EXPORT_CHECKS_SQL,
    key_drift.payload_key_drift: quality_sql.KEY_USAGE_SQL,
    report_folder.audit_report_folder: quality_sql.FOLDER_AUDIT_SQL,
    profile.profile_transactions: quality_sql.COLUMN_PROFILES_SQL,
    profile.amount_format_audit: quality_sql.AMOUNT_FORMATS_SQL,
    reconcile.message_funnel: quality_sql.MESSAGE_FATES_SQL,
    reconcile.reconcile_report_table: quality_sql.TABLE_AGAINST_REPORT_SQL,
    spend.report_spend_rollup: analytics_sql.SPEND_ROLLUP_SQL,
    spend.report_top_cities: analytics_sql.TOP_CITIES_SQL,
    spend.report_state_growth: analytics_sql.STATE_GROWTH_SQL,
    spend.report_busy_hours: analytics_sql.BUSY_HOURS_SQL,
    merchants.merchant_monthly_totals: analytics_sql.MERCHANT_MONTHS_SQL,
    merchants.merchant_error_breakdown: analytics_sql.MERCHANT_ERRORS_SQL,
    billing.card_monthly_statement: analytics_sql.MONTHLY_STATEMENTS_SQL,
    billing.match_refunds: analytics_sql.MATCHED_REFUNDS_SQL,
    billing.recurring_charges: analytics_sql.SUBSCRIPTIONS_SQL,
    billing.double_charges: analytics_sql.DOUBLE_CHARGES_SQL,
    card_signals.card_velocity: analytics_sql.TRAILING_ACTIVITY_SQL,
    card_signals.state_hop_alerts: analytics_sql.STATE_HOPS_SQL,
    card_signals.amount_outliers: analytics_sql.PURCHASE_OUTLIERS_SQL,
    fraud.fraud_rate_by_segment: analytics_sql.FRAUD_RATES_SQL,
    fraud.common_purchase_points: analytics_sql.POINTS_OF_COMPROMISE_SQL,
    networks.fraud_rings: analytics_sql.FRAUD_RINGS_SQL,
    networks.fraud_risk_propagation: analytics_sql.RISK_SCORES_SQL,
    outputs.streamed_messages: steps_sql.STREAMED_MESSAGES_SQL,
    outputs.through_topic: steps_sql.ALL_TRANSACTIONS_SQL,
    outputs.through_csv_stream: steps_sql.TRIMMED_FIELDS_SQL,
    outputs.through_partitioned_csv_stream: steps_sql.TRIMMED_FIELDS_SQL,
    outputs.through_single_file_stream: steps_sql.TRIMMED_FIELDS_SQL,
    outputs.through_csv_appends: steps_sql.APPENDED_TRANSACTIONS_SQL,
    outputs.through_database: steps_sql.ALL_TRANSACTIONS_SQL,
    outputs.first_transactions: steps_sql.FIRST_TRANSACTIONS_SQL,
    transforms.report_columns: steps_sql.REPORT_COLUMNS_SQL,
    transforms.merchant_columns: steps_sql.MERCHANT_COLUMNS_SQL,
    transforms.columns_without_flag: steps_sql.COLUMNS_WITHOUT_FLAG_SQL,
    transforms.flattened_payloads: steps_sql.FLATTENED_PAYLOADS_SQL,
    transforms.legitimate_transactions: steps_sql.LEGITIMATE_SQL,
    transforms.non_fraud_transactions: steps_sql.NON_FRAUD_SQL,
    transforms.fraudulent_transactions: steps_sql.FRAUDULENT_SQL,
    transforms.transactions_of_year: steps_sql.ONE_YEAR_SQL,
    transforms.transactions_of_month: steps_sql.ONE_MONTH_SQL,
    transforms.messages_with_payload: steps_sql.MESSAGES_WITH_PAYLOAD_SQL,
    transforms.json_payloads: steps_sql.JSON_PAYLOADS_SQL,
    transforms.payload_texts: steps_sql.PAYLOAD_TEXTS_SQL,
    transforms.decoded_underscore_messages: steps_sql.UNDERSCORE_FIELDS_SQL,
    transforms.decoded_spaced_messages: steps_sql.SPACED_FIELDS_SQL,
    transforms.decoded_delimited_messages: steps_sql.DELIMITED_FIELDS_SQL,
    transforms.report_dates: steps_sql.REPORT_DATES_SQL,
    transforms.report_times: steps_sql.REPORT_TIMES_SQL,
    transforms.amounts_without_symbol: steps_sql.STRIPPED_AMOUNTS_SQL,
    transforms.amounts_as_floats: steps_sql.FLOAT_AMOUNTS_SQL,
    transforms.amounts_in_local_currency: steps_sql.LOCAL_AMOUNTS_SQL,
    transforms.delimited_amounts: steps_sql.DELIMITED_AMOUNTS_SQL,
    transforms.stamped_transactions: steps_sql.TIMESTAMPED_TRANSACTIONS_SQL,
    outputs.messages_appended_on_a_timer: steps_sql.STREAMED_MESSAGES_SQL,
    outputs.messages_appended_live: steps_sql.STREAMED_MESSAGES_SQL,
    lost_offsets.surviving_messages: monitors_sql.SURVIVING_MESSAGES_SQL,
    outputs.through_batch_handler: steps_sql.UNTRIMMED_FIELDS_SQL,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_result_matches_reference_sql(spark, odd_tables, query):
    assert_matches_sql(query(spark, odd_tables), EXPECTED_SQL[query], odd_tables)
