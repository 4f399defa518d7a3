"""Test every query that can be expressed in SQL against its reference SQL."""

import pytest

from matchcast.queries import (
    evaluation,
    evaluation_sql,
    extraction,
    extraction_sql,
    feed,
    feed_sql,
    landing,
    landing_sql,
    markets,
    markets_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    usage,
    usage_sql,
)
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    extraction.competition_contexts: extraction_sql.COMPETITION_CONTEXTS,
    extraction.events_with_context: extraction_sql.EVENTS_WITH_CONTEXT,
    extraction.card_events: extraction_sql.CARD_EVENTS,
    extraction.team_outcome_features: extraction_sql.TEAM_OUTCOME_FEATURES,
    extraction.team_sog_features: extraction_sql.TEAM_SOG_FEATURES,
    extraction.player_sog_features: extraction_sql.PLAYER_SOG_FEATURES,
    extraction.rejected_matches: extraction_sql.REJECTED_MATCHES,
    extraction.extract_feature_files: extraction_sql.EXTRACTED_FEATURE_TOTALS,
    landing.read_competition_files: landing_sql.COMPETITION_RECORDS,
    landing.read_match_files: landing_sql.MATCH_RECORDS,
    landing.read_event_files: landing_sql.EVENT_RECORDS,
    landing.audit_landed_files: landing_sql.FILE_AUDIT,
    landing.load_feature_files: landing_sql.FEATURE_RECORDS,
    landing.clean_feature_keys: landing_sql.CLEAN_FEATURE_KEYS,
    landing.merge_feature_sources: landing_sql.MERGED_FEATURE_SOURCES,
    landing.resume_source_extraction: landing_sql.RESUMED_EXTRACTION,
    landing.prepare_datasets: landing_sql.PREPARED_SPLIT_SUMMARY,
    preparation.ingest_summary: preparation_sql.INGEST_SUMMARY,
    preparation.impute_medians: preparation_sql.IMPUTED_MATCH_ROWS,
    preparation.enrich_player_rows: preparation_sql.ENRICHED_PLAYER_ROWS,
    preparation.player_history_average: preparation_sql.PLAYER_HISTORY_AVERAGE,
    preparation.assign_folds: preparation_sql.FOLD_ASSIGNMENT,
    preparation.fit_scalers: preparation_sql.SCALER_STATISTICS,
    preparation.build_feature_store: preparation_sql.FEATURE_STORE,
    preparation.constant_columns: preparation_sql.CONSTANT_COLUMNS,
    preparation.target_profile: preparation_sql.TARGET_PROFILE,
    preparation.feature_target_correlation: preparation_sql.FEATURE_TARGET_CORRELATION,
    evaluation.regression_metrics: evaluation_sql.REGRESSION_METRICS,
    evaluation.residual_histogram: evaluation_sql.RESIDUAL_HISTOGRAM,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.outcome_probability_quality: evaluation_sql.OUTCOME_PROBABILITY_QUALITY,
    evaluation.select_best_candidates: evaluation_sql.BEST_CANDIDATES,
    evaluation.player_quality_gate: evaluation_sql.PLAYER_QUALITY_GATE,
    evaluation.naive_baselines: evaluation_sql.NAIVE_BASELINES,
    evaluation.split_overlap: evaluation_sql.SPLIT_OVERLAP,
    evaluation.prediction_parity: evaluation_sql.PREDICTION_PARITY,
    evaluation.top_model_features: evaluation_sql.TOP_MODEL_FEATURES,
    markets.outcome_market: markets_sql.OUTCOME_MARKET,
    markets.goals_market: markets_sql.GOALS_MARKET,
    markets.corners_market: markets_sql.CORNERS_MARKET,
    markets.cards_market: markets_sql.CARDS_MARKET,
    markets.btts_market: markets_sql.BTTS_MARKET,
    markets.market_backtest: markets_sql.MARKET_BACKTEST,
    feed.snapshot_period_gate: feed_sql.SNAPSHOT_PERIOD_GATE,
    feed.snapshot_features: feed_sql.SNAPSHOT_FEATURES,
    feed.live_feature_skew: feed_sql.LIVE_FEATURE_SKEW,
    scoring.score_archived_rows: scoring_sql.ARCHIVED_ROW_SCORES,
    scoring.halftime_goals_from_events: scoring_sql.HALFTIME_GOALS,
    scoring.live_feature_matrix: scoring_sql.LIVE_FEATURE_MATRIX,
    scoring.score_live_requests: scoring_sql.LIVE_RESPONSES,
    scoring.score_stored_requests: scoring_sql.STORED_RESPONSES,
    scoring.gateway_predictions: scoring_sql.GATEWAY_ANSWERS,
    scoring.score_feed_snapshots: scoring_sql.FEED_PREDICTIONS,
    usage.click_report: usage_sql.CLICK_REPORT,
    streams.stream_feed_predictions: scoring_sql.FEED_PREDICTIONS,
    streams.stream_latest_prediction: streams_sql.LATEST_PREDICTIONS,
    streams.stream_active_fixtures: streams_sql.ACTIVE_FIXTURES,
    streams.stream_request_scoring: streams_sql.ALL_RESPONSES,
    streams.stream_source_ingest: landing_sql.MATCH_INGEST_STATES,
    streams.stream_feature_ingest: landing_sql.INGESTED_FEATURES,
    streams.stream_late_event_upsert: extraction_sql.TEAM_OUTCOME_FEATURES,
    streams.stream_click_counts: usage_sql.CLICK_REPORT,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_tables, query):
    expected = run_sql(REFERENCE_SQL[query], sample_tables)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, sample_tables), expected)


def test_envelopes_match_reference_sql_and_share_timestamp(spark, sample_tables):
    envelopes_df = markets.prediction_envelopes(spark, sample_tables)
    expected = run_sql(markets_sql.PREDICTION_ENVELOPE_FIELDS, sample_tables)
    assert_same_rows(envelopes_df.drop("generated_at"), expected)
    assert envelopes_df.select("generated_at").dropna().distinct().count() == 1
