"""Compare each job that has a reference SQL query against that query on the sample tables."""

import pytest

from capshare.plans import (
    caps,
    caps_sql,
    feed_checks,
    feed_checks_sql,
    identity,
    identity_sql,
    listing_checks,
    listing_checks_sql,
    listings,
    listings_sql,
    panel,
    panel_sql,
    panel_upkeep,
    player_panel,
    player_panel_sql,
    profiling,
    profiling_sql,
    salaries,
    salaries_sql,
    stints,
    stints_sql,
    trends,
    trends_sql,
    updates,
    updates_sql,
)
from capshare.streaming import feeds, feeds_sql
from capshare.streaming import listings as listing_streams
from capshare.streaming import listings_sql as listing_streams_sql
from tests.helpers import assert_matches_sql, get_executed_plan

CASES = [
    (caps.cap_table, caps_sql.CAP_TABLE),
    (feed_checks.box_score_violations, feed_checks_sql.BOX_SCORE_VIOLATIONS),
    (feed_checks.feed_reconciliation, feed_checks_sql.FEED_RECONCILIATION),
    (feed_checks.minutes_floor_losses, feed_checks_sql.MINUTES_FLOOR_LOSSES),
    (feed_checks.null_counts, feed_checks_sql.NULL_COUNTS),
    (feed_checks.traded_players, feed_checks_sql.TRADED_PLAYERS),
    (feed_checks.zip_by_position, feed_checks_sql.ZIP_BY_POSITION),
    (feeds.stream_dedup_stints, feeds_sql.DISTINCT_STINTS),
    (feeds.stream_feed_pairing, feeds_sql.FEED_PAIRS),
    (feeds.stream_season_stats, stints_sql.SEASON_STATS),
    (feeds.stream_stint_upsert, updates_sql.LATEST_UPDATES),
    (identity.fuzzy_name_matches, identity_sql.FUZZY_NAME_MATCHES),
    (identity.link_salaries_to_player_ids, identity_sql.SALARY_PLAYER_IDS),
    (identity.name_dictionary, identity_sql.NAME_DICTIONARY),
    (identity.name_key_collisions, identity_sql.NAME_KEY_COLLISIONS),
    (identity.player_identity_clusters, identity_sql.PLAYER_IDENTITY_CLUSTERS),
    (identity.unmatched_names, identity_sql.UNMATCHED_NAMES),
    (listing_checks.league_median_pay, listing_checks_sql.LEAGUE_MEDIAN_PAY),
    (
        listing_checks.listing_edition_changes,
        listing_checks_sql.LISTING_EDITION_CHANGES,
    ),
    (listing_checks.salary_value_counts, listing_checks_sql.SALARY_VALUE_COUNTS),
    (listing_streams.stream_crawl_health, listing_streams_sql.CRAWL_HEALTH),
    (listing_streams.stream_league_payroll, listing_streams_sql.LEAGUE_PAYROLL),
    (listing_streams.stream_salary_table, listings_sql.SALARY_TABLE),
    (listings.html_bind_header, listings_sql.HTML_BIND_HEADER),
    (listings.html_page_count, listings_sql.HTML_PAGE_COUNT),
    (listings.html_table_rows, listings_sql.HTML_TABLE_ROWS),
    (listings.listing_changes, listings_sql.LISTING_CHANGES),
    (listings.page_manifest, listings_sql.PAGE_MANIFEST),
    (listings.page_quality_audit, listings_sql.PAGE_QUALITY_AUDIT),
    (listings.salary_table, listings_sql.SALARY_TABLE),
    (panel.panel_build_checks, panel_sql.PANEL_BUILD_CHECKS),
    (panel.salary_panel, panel_sql.SALARY_PANEL),
    (panel_upkeep.panel_season_refresh, panel_sql.REFRESHED_PANEL),
    (player_panel.player_id_panel, player_panel_sql.PLAYER_ID_PANEL),
    (profiling.box_outliers, profiling_sql.BOX_OUTLIERS),
    (profiling.corr_matrix, profiling_sql.CORR_MATRIX),
    (profiling.facet_histogram, profiling_sql.FACET_HISTOGRAM),
    (profiling.facet_points, profiling_sql.FACET_POINTS),
    (profiling.histogram, profiling_sql.HISTOGRAM),
    (profiling.panel_profile_report, profiling_sql.PROFILE_CONTROL_TOTALS),
    (profiling.quantile_bins, profiling_sql.QUANTILE_BINS),
    (profiling.season_median_share, profiling_sql.SEASON_MEDIAN_SHARE),
    (profiling.target_by_quartile, profiling_sql.TARGET_BY_QUARTILE),
    (profiling.training_panel_from_csv, profiling_sql.TRAINING_PANEL),
    (salaries.clean_salary_rows, salaries_sql.CLEAN_SALARY_ROWS),
    (salaries.row_position, salaries_sql.ROW_POSITION),
    (salaries.salary_cap_share, salaries_sql.SALARY_CAP_SHARE),
    (salaries.salary_changes, salaries_sql.SALARY_CHANGES),
    (salaries.season_pay_inequality, salaries_sql.SEASON_PAY_INEQUALITY),
    (salaries.team_payroll_concentration, salaries_sql.TEAM_PAYROLL_CONCENTRATION),
    (stints.career_to_date_rates, stints_sql.CAREER_TO_DATE_RATES),
    (stints.ordered_head, stints_sql.ORDERED_HEAD),
    (stints.rate_collapse, stints_sql.RATE_COLLAPSE),
    (stints.rate_collapse_totals, stints_sql.RATE_COLLAPSE_TOTALS),
    (stints.season_scan, stints_sql.SEASON_SCAN),
    (stints.season_stats, stints_sql.SEASON_STATS),
    (stints.share_concentration, stints_sql.SHARE_CONCENTRATION),
    (stints.stint_minute_shares, stints_sql.STINT_MINUTE_SHARES),
    (stints.weighted_collapse, stints_sql.WEIGHTED_COLLAPSE),
    (trends.season_relationships, trends_sql.SEASON_RELATIONSHIPS),
    (trends.season_share_boxes, trends_sql.SEASON_SHARE_BOXES),
    (trends.season_share_drift, trends_sql.SEASON_SHARE_DRIFT),
    (updates.ingest_stint_updates, updates_sql.CHECKED_UPDATES),
    (updates.upsert_stint_updates, updates_sql.CORRECTED_STINTS),
]


@pytest.mark.parametrize(
    ("job", "statement"), CASES, ids=[job.__name__ for job, _ in CASES]
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df, data_dir, statement)
    plan = get_executed_plan(result_df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
