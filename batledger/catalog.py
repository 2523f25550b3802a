"""Registry of named queries. Each takes `(spark, data_dir)` and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from batledger.jobs import (
    column_writes,
    export,
    history,
    merging,
    rates,
    refresh,
    report,
    setup,
)
from batledger.models import (
    anomalies,
    difficulty,
    imputation,
    milestones,
    outlook,
    profiles,
    run_values,
    shrinkage,
)
from batledger.plans.careers import curves, peaks
from batledger.plans.networks import moves, teammates
from batledger.plans.quality import consistency, coverage, identity, rules
from batledger.plans.rankings import leaders, percentiles, records
from batledger.plans.seasons import conventions, metrics, naming
from batledger.plans.totals import leagues, players, sketches, teams
from batledger.streaming import feed, ingest, patches, totals

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "yearly_rates": rates.yearly_rates,
    "season_ops_plus": rates.season_ops_plus,
    "rate_column_writes": column_writes.rate_column_writes,
    "batting_report": report.batting_report,
    "backfill_batting_avg": report.backfill_batting_avg,
    "ensure_tables": setup.ensure_tables,
    "reset_tables": setup.reset_tables,
    "scan_table": setup.scan_table,
    "upsert_rows": merging.upsert_rows,
    "merge_player_info": merging.merge_player_info,
    "upsert_columns": merging.upsert_columns,
    "reload_stale_rates": merging.reload_stale_rates,
    "player_profile_export": export.player_profile_export,
    "batting_csv_export": export.batting_csv_export,
    "stint_revision_history": history.stint_revision_history,
    "incremental_rates_refresh": refresh.incremental_rates_refresh,
    "stint_collapse_loss": conventions.stint_collapse_loss,
    "batting_avg_disagreement": conventions.batting_avg_disagreement,
    "obp_formula_gap": conventions.obp_formula_gap,
    "project_metric": metrics.project_metric,
    "filter_modern_era": metrics.filter_modern_era,
    "filter_early_era": metrics.filter_early_era,
    "zero_fill_counts": metrics.zero_fill_counts,
    "batting_avg": metrics.batting_avg,
    "slugging": metrics.slugging,
    "obp_modern": metrics.obp_modern,
    "obp_early": metrics.obp_early,
    "obp_all_eras": metrics.obp_all_eras,
    "batting_avg_rounded": metrics.batting_avg_rounded,
    "format_avg": metrics.format_avg,
    "named_seasons": naming.named_seasons,
    "broken_references": consistency.broken_references,
    "team_runs_reconciliation": consistency.team_runs_reconciliation,
    "release_diff": consistency.release_diff,
    "stat_coverage": coverage.stat_coverage,
    "duplicate_player_candidates": identity.duplicate_player_candidates,
    "player_identity_groups": identity.player_identity_groups,
    "batting_rule_violations": rules.batting_rule_violations,
    "biography_violations": rules.biography_violations,
    "league_rates_rollup": leagues.league_rates_rollup,
    "origin_handedness_cube": leagues.origin_handedness_cube,
    "true_season_totals": players.true_season_totals,
    "career_totals": players.career_totals,
    "career_to_date": players.career_to_date,
    "park_adjusted_ops_plus": players.park_adjusted_ops_plus,
    "approx_distinct_players": sketches.approx_distinct_players,
    "approx_rate_quantiles": sketches.approx_rate_quantiles,
    "approx_frequent_keys": sketches.approx_frequent_keys,
    "team_season_batting": teams.team_season_batting,
    "postseason_batting_edge": teams.postseason_batting_edge,
    "season_leaders": leaders.season_leaders,
    "franchise_leaders": leaders.franchise_leaders,
    "season_percentiles": percentiles.season_percentiles,
    "record_progression": records.record_progression,
    "aging_curve": curves.aging_curve,
    "career_survival": curves.career_survival,
    "peak_five_seasons": peaks.peak_five_seasons,
    "season_streaks": peaks.season_streaks,
    "midseason_moves": moves.midseason_moves,
    "team_flow_rank": moves.team_flow_rank,
    "long_time_teammates": teammates.long_time_teammates,
    "teammate_components": teammates.teammate_components,
    "teammate_separation": teammates.teammate_separation,
    "stream_enriched_stints": feed.stream_enriched_stints,
    "stream_revision_activity": feed.stream_revision_activity,
    "stream_batting_load": ingest.stream_batting_load,
    "stream_cell_patches": patches.stream_cell_patches,
    "stream_patch_conflicts": patches.stream_patch_conflicts,
    "stream_season_rates": totals.stream_season_rates,
    "stream_home_run_leaders": totals.stream_home_run_leaders,
    "suspect_seasons": anomalies.suspect_seasons,
    "league_difficulty": difficulty.league_difficulty,
    "impute_sacrifice_flies": imputation.impute_sacrifice_flies,
    "career_milestone_odds": milestones.career_milestone_odds,
    "next_season_forecast": outlook.next_season_forecast,
    "last_season_risk": outlook.last_season_risk,
    "similar_careers": profiles.similar_careers,
    "batter_archetypes": profiles.batter_archetypes,
    "batting_run_values": run_values.batting_run_values,
    "shrunk_batting_avg": shrinkage.shrunk_batting_avg,
}
