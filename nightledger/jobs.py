"""The jobs that can be run by name. Each takes a session and a folder of tables or a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from nightledger.plans.corrections.backdated import backdated_changes_restatement
from nightledger.plans.corrections.erasure import former_clients_erasure
from nightledger.plans.corrections.retention import warehouse_retention
from nightledger.plans.fraud.as_of import fraud_report_as_of
from nightledger.plans.fraud.compromise import common_points_of_compromise
from nightledger.plans.fraud.enrichment import (
    card_sequence_features,
    enrich_transactions,
    enrich_transactions_as_of,
)
from nightledger.plans.fraud.incremental import fraud_alerts_incremental
from nightledger.plans.fraud.patterns import (
    amount_guessing_chains,
    other_city_within_hour,
)
from nightledger.plans.fraud.reconciliation import fraud_report_reconciliation
from nightledger.plans.fraud.report import fraud_report
from nightledger.plans.fraud.single_rules import (
    rule_amount_guessing,
    rule_contract,
    rule_passport,
    rule_two_cities,
)
from nightledger.plans.fraud.summaries import (
    client_alert_cases,
    fraud_daily_summary,
    rule_threshold_sweep,
    terminal_risk_ranking,
)
from nightledger.plans.fraud.velocity import card_velocity_features
from nightledger.plans.history.loads import (
    accounts_history_load,
    cards_history_load,
    clients_history_load,
)
from nightledger.plans.history.terminals import (
    terminals_history_load,
    terminals_history_tracked,
)
from nightledger.plans.history.upkeep import (
    accounts_delete_keep_history,
    cards_inferred_members,
    clients_history_by_comparison,
    clients_history_repair,
)
from nightledger.plans.history.views import (
    card_ownership_periods,
    client_attribute_changes,
    current_card_holders,
    portfolio_daily_counts,
)
from nightledger.plans.ingest.blacklist import blacklist_file_load
from nightledger.plans.ingest.controls import (
    duplicate_transactions,
    inbox_batch_plan,
    late_arrival_profile,
    transaction_file_controls,
)
from nightledger.plans.ingest.extract import (
    advance_watermarks,
    source_increment_extract,
)
from nightledger.plans.ingest.transactions import (
    transactions_fact_rewrite,
    transactions_quarantine,
    transactions_upsert,
)
from nightledger.plans.marts.estimates import (
    approx_active_cards,
    approx_amount_quantiles,
    blacklist_prescreen,
    heavy_hitter_keys,
)
from nightledger.plans.marts.turnover import daily_totals_restatement, turnover_rollup
from nightledger.plans.marts.watch_lists import (
    blacklist_exposure,
    expiring_documents,
    spend_after_client_change,
)
from nightledger.plans.models.amount_profiles import card_amount_outliers
from nightledger.plans.models.anomalies import transaction_anomaly_scores
from nightledger.plans.models.reject_probability import reject_probability_model
from nightledger.plans.models.segments import card_behaviour_segments
from nightledger.plans.networks.identities import (
    blacklist_link_distance,
    client_identity_clusters,
)
from nightledger.plans.networks.risk_spread import card_terminal_risk_spread
from nightledger.plans.nightly.first_load import warehouse_initial_load
from nightledger.plans.quality.sources import (
    blacklist_reconciliation,
    source_history_reconciliation,
    source_key_changes,
    source_validation,
)
from nightledger.plans.quality.warehouse import (
    history_integrity_audit,
    orphan_references,
    report_fanout_audit,
    uses_outside_lifetime,
)
from nightledger.streaming.activity import (
    stream_card_sessions,
    stream_terminal_reject_bursts,
)
from nightledger.streaming.dimensions import (
    stream_accounts_history,
    stream_terminal_registry,
)
from nightledger.streaming.documents import (
    stream_blacklist_lookback,
    stream_document_alerts,
)
from nightledger.streaming.sequence_alerts import (
    stream_amount_guessing_alerts,
    stream_two_cities_alerts,
)
from nightledger.streaming.transactions import (
    stream_hourly_totals,
    stream_transactions_ingest,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        amount_guessing_chains,
        card_sequence_features,
        card_velocity_features,
        client_alert_cases,
        common_points_of_compromise,
        enrich_transactions,
        enrich_transactions_as_of,
        fraud_alerts_incremental,
        fraud_daily_summary,
        fraud_report,
        fraud_report_as_of,
        fraud_report_reconciliation,
        other_city_within_hour,
        rule_amount_guessing,
        rule_contract,
        rule_passport,
        rule_threshold_sweep,
        rule_two_cities,
        terminal_risk_ranking,
        accounts_delete_keep_history,
        accounts_history_load,
        card_ownership_periods,
        cards_history_load,
        cards_inferred_members,
        client_attribute_changes,
        clients_history_by_comparison,
        clients_history_load,
        clients_history_repair,
        current_card_holders,
        portfolio_daily_counts,
        terminals_history_load,
        terminals_history_tracked,
        backdated_changes_restatement,
        former_clients_erasure,
        warehouse_retention,
        advance_watermarks,
        blacklist_file_load,
        duplicate_transactions,
        inbox_batch_plan,
        late_arrival_profile,
        source_increment_extract,
        transaction_file_controls,
        transactions_fact_rewrite,
        transactions_quarantine,
        transactions_upsert,
        approx_active_cards,
        approx_amount_quantiles,
        blacklist_exposure,
        blacklist_prescreen,
        daily_totals_restatement,
        expiring_documents,
        heavy_hitter_keys,
        spend_after_client_change,
        turnover_rollup,
        card_amount_outliers,
        card_behaviour_segments,
        reject_probability_model,
        transaction_anomaly_scores,
        blacklist_link_distance,
        card_terminal_risk_spread,
        client_identity_clusters,
        warehouse_initial_load,
        blacklist_reconciliation,
        history_integrity_audit,
        orphan_references,
        report_fanout_audit,
        source_history_reconciliation,
        source_key_changes,
        source_validation,
        uses_outside_lifetime,
        stream_accounts_history,
        stream_amount_guessing_alerts,
        stream_blacklist_lookback,
        stream_card_sessions,
        stream_document_alerts,
        stream_hourly_totals,
        stream_terminal_registry,
        stream_terminal_reject_bursts,
        stream_transactions_ingest,
        stream_two_cities_alerts,
    )
}
