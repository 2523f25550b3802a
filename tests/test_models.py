"""Test the models against reference solutions and held-out seasons."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    crc32,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import ArrayType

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
from batledger.operators.clustering import k_means
from batledger.operators.effects import fit_group_effects
from batledger.operators.keys import get_current_stints
from batledger.schemas import (
    BATTING_SCHEMA,
    COUNTS,
    DOUBLE,
    INT,
    SEASON_KEY,
    TEXT,
    layout,
)
from batledger.sources.datasets import Datasets
from tests.support import make_df, to_sorted_tuples


@pytest.fixture(scope="module")
def data(spark, data_root):
    return Datasets(spark, str(data_root / "sf0.01"))


def rmse(errors):
    return math.sqrt((errors**2).mean())


def auc(scores, labels):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (~labels).sum())


def fit_ridge_effects(factors, weights, values, penalty):
    design = pd.get_dummies(factors.astype(str), prefix_sep=" ").astype(float)
    gram = design.T.to_numpy() * weights.to_numpy() @ design.to_numpy()
    rhs = design.T.to_numpy() @ (weights * values).to_numpy()
    return dict(zip(design, np.linalg.solve(gram + penalty * np.eye(len(rhs)), rhs)))


def test_league_difficulty_minimizes_its_objective(awkward_data):
    stints = get_current_stints(awkward_data.records)
    valid = stints.filter(
        "lgid IS NOT NULL AND ab > 0 AND hits BETWEEN 0 AND ab"
    ).toPandas()
    valid = valid.astype({"ab": float, "hits": float}).assign(
        at=valid.yearid.astype(str) + valid.lgid
    )
    mean = valid.hits.sum() / valid.ab.sum()
    effects = fit_ridge_effects(
        valid[["playerid", "at"]], valid.ab, valid.hits / valid.ab - mean, 300
    )

    actual = to_sorted_tuples(difficulty.compute_neutral_averages(awkward_data.records))
    assert len(actual) == valid["at"].nunique()
    for yearid, lgid, *metrics in actual:
        group = valid[valid["at"] == f"{yearid}{lgid}"]
        neutral_avg = mean + effects[f"at {yearid}{lgid}"]
        assert metrics == pytest.approx(
            [len(group), group.hits.sum() / group.ab.sum(), neutral_avg]
        )


def test_group_effects_match_dense_solution(spark):
    rng = np.random.default_rng(9)
    cells = pd.DataFrame(
        {"who": rng.integers(0, 30, 70), "club": rng.integers(0, 4, 70)}
    )
    cells = cells.drop_duplicates()
    cells = cells.assign(
        weight=rng.uniform(1, 50, len(cells)), value=rng.random(len(cells))
    )
    expected = fit_ridge_effects(cells[["who", "club"]], cells.weight, cells.value, 5)

    rows = cells.assign(weighted_value=cells.weight * cells.value).to_dict("records")
    df = make_df(
        spark, layout((INT, "who club"), (DOUBLE, "weight weighted_value")), rows
    )
    actual = to_sorted_tuples(fit_group_effects(df, "who", ["club"], 5))
    assert dict(actual) == pytest.approx(
        {club: expected[f"club {club}"] for club in range(4)}
    )


def beta_binomial_log_likelihood(seasons, alpha, beta):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    log_terms = (log_beta(hits + alpha, ab - hits + beta) for hits, ab in seasons)
    return sum(log_terms) / len(seasons) - log_beta(alpha, beta)


def test_priors_fit_at_least_as_well_as_grid_search(spark):
    rng = np.random.default_rng(10)
    at_bats = rng.integers(1, 600, 60)
    seasons_by_year = [
        list(
            zip(rng.binomial(at_bats, rng.beta(60, 170, 60)).tolist(), at_bats.tolist())
        ),
        list(zip(rng.binomial(at_bats, 0.25).tolist(), at_bats.tolist())),
        [(150, 500)],
        [(0, 10), (0, 600)],
        [(4, 4), (90, 90)],
        [(0, 50), (50, 50), (0, 9)],
        [(1, 1), (0, 1), (0, 1)],
        [(900_000, 1_000_000), *[(0, 3), (1, 8), (2, 9)] * 10],
    ]
    rows = [
        {"playerid": str(n), "yearid": yearid, "hits": hits, "ab": ab}
        for yearid, seasons in enumerate(seasons_by_year)
        for n, (hits, ab) in enumerate([*seasons, (None, 5), (6, 5), (-1, 5), (0, 0)])
    ]
    result = shrinkage.compute_shrunk_averages(
        make_df(spark, BATTING_SCHEMA, rows)
    ).toPandas()
    assert np.allclose(
        result.shrunk_avg,
        (result.hits + result.alpha) / (result.ab + result.alpha + result.beta),
    )
    means = [1e-9, 1 - 1e-9, *np.linspace(0.005, 0.995, 199)]
    for yearid, seasons in enumerate(seasons_by_year):
        year_rows = result[result.yearid == yearid]
        ((alpha, beta),) = year_rows[["alpha", "beta"]].drop_duplicates().to_numpy()
        best_log_likelihood = max(
            beta_binomial_log_likelihood(
                seasons, mean * strength, (1 - mean) * strength
            )
            for mean in means
            for strength in np.geomspace(1e-5, 1e8, 60)
        )
        assert len(year_rows) == len(seasons)
        assert (
            beta_binomial_log_likelihood(seasons, alpha, beta)
            >= best_log_likelihood - 1e-4
        )


def test_sacrifice_fly_imputation_beats_flat_rate_on_held_out_years(data):
    result = imputation.estimate_sacrifice_flies(data.seasons)
    pdf = result.join(data.seasons.drop("sf"), SEASON_KEY).toPandas()
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    assert len(pdf) == data.seasons.filter("ab >= 0").count()
    assert (test.yearid % 5 == 0).all() and (train.yearid % 5 != 0).all()
    baseline = test.ab * train.sf.sum() / train.ab.sum()
    assert rmse(test.sf_estimate - test.sf) <= 0.85 * rmse(baseline - test.sf)

    plate_appearances = (
        pdf.ab
        + pdf.bb
        + pdf.hbp
        + pdf.sf.where(pdf.split != "unknown", pdf.sf_estimate)
    )
    expected = (pdf.hits + pdf.bb + pdf.hbp) / plate_appearances.replace(0, np.nan)
    assert np.allclose(pdf.obp_comparable, expected, equal_nan=True)

    masked_sf = when(col("yearid") % 5 == 0, 99).otherwise(col("sf"))
    masked_result = imputation.estimate_sacrifice_flies(
        data.seasons.withColumn("sf", masked_sf)
    )
    assert_column_approx_equal(masked_result, result, "sf_estimate")


def assert_column_approx_equal(actual_df, expected_df, column):
    actual, expected = (
        [row[-1] for row in to_sorted_tuples(df, *SEASON_KEY, column)]
        for df in (actual_df, expected_df)
    )
    assert actual == pytest.approx(expected) and expected


def test_forecast_beats_naive_baseline_without_future_leakage(data):
    result = outlook.forecast_slugging(data.seasons, data.people)
    labeled = result.dropna().toPandas()
    assert rmse(labeled.forecast - labeled.next_slg) <= 0.87 * rmse(
        labeled.slg - labeled.next_slg
    )

    masked_people = data.people.withColumns(
        {"finalgame": lit(None), "deathyear": lit(None)}
    )
    truncated_result = outlook.forecast_slugging(
        data.seasons.filter("yearid <= 2004"), masked_people
    )
    assert_column_approx_equal(
        truncated_result, result.filter("yearid <= 2004"), "forecast"
    )


def test_retirement_risk_is_calibrated_and_beats_playing_time_baseline(data):
    risks = outlook.predict_retirement_risk(data.seasons, data.people)
    pdf = risks.join(data.seasons, SEASON_KEY).toPandas()
    assert auc(pdf.risk, pdf.was_last) >= auc(-pdf.ab.fillna(0), pdf.was_last) + 0.02
    assert pdf.risk.mean() == pytest.approx(pdf.was_last.mean(), abs=0.03)


def test_retirement_risk_has_no_future_leakage(data):
    result = outlook.predict_retirement_risk(data.seasons, data.people).filter(
        "yearid <= 2004"
    )
    is_future = col("yearid") > 2004
    masked_seasons = data.seasons.withColumns(
        {name: when(is_future, 7).otherwise(col(name)) for name in COUNTS}
    )
    # Dropping later seasons of players active from 2000 to 2004 does not change any training label.
    scored_players = (
        result.select("playerid").distinct().withColumn("scored", lit(True))
    )
    masked_seasons = masked_seasons.join(scored_players, "playerid", "left").filter(
        ~is_future | isnull("scored")
    )
    masked_people = data.people.withColumns(
        {"finalgame": lit(None), "deathyear": lit(None)}
    )
    masked_result = outlook.predict_retirement_risk(
        masked_seasons, masked_people
    ).filter("yearid <= 2004")
    assert_column_approx_equal(masked_result, result, "risk")


def test_retirement_risk_beats_baseline_on_pre_2000_data(data):
    risks = outlook.predict_retirement_risk(
        data.seasons.filter("yearid < 2000"), data.people, 1975
    )
    pdf = risks.join(data.seasons, SEASON_KEY).toPandas()
    assert auc(pdf.risk, pdf.was_last) > auc(-pdf.ab.fillna(0), pdf.was_last)


def test_models_are_robust_to_extreme_outliers(data):
    # Inject synthetic outliers: set some counts in the training years to the int32 maximum.
    bucket = when(col("yearid") < 1990, crc32(concat_ws("", *SEASON_KEY)) % 600)
    outlier_columns = {
        name: when(bucket == n, 2**31 - 1).otherwise(col(name))
        for n, name in enumerate(["ab", "hits", "rbi", "sf"])
    }
    for fit, column, tolerance in (
        (imputation.estimate_sacrifice_flies, "sf_estimate", 0.05),
        (
            lambda seasons: outlook.forecast_slugging(seasons, data.people),
            "forecast",
            0.003,
        ),
    ):
        clean, corrupted = (
            fit(seasons)
            .filter("yearid >= 2000")
            .toPandas()
            .set_index(SEASON_KEY)[column]
            for seasons in (data.seasons, data.seasons.withColumns(outlier_columns))
        )
        assert rmse(clean - corrupted) < tolerance


def test_run_values_match_direct_ridge_fit(warehouse, data):
    stints = get_current_stints(data.records).toPandas()
    stints["singles"] = stints.hits - stints.doubles - stints.triples - stints.hr
    stints = stints.assign(walks=stints.bb + stints.hbp, outs=stints.ab - stints.hits)
    events = run_values.EVENTS
    valid = stints[(stints[["runs", *events]] >= 0).all(axis=1)]
    team_totals = valid.groupby(["teamid", "yearid"])[["runs", *events]].sum()
    coefficients = np.linalg.lstsq(
        np.vstack([team_totals[events], np.eye(7)]), np.pad(team_totals.runs, (0, 7))
    )[0]
    valid = valid.assign(
        trips=valid.ab + valid.walks, batting_runs=valid[events] @ coefficients
    )
    expected = valid.groupby(SEASON_KEY)[["trips", "batting_runs"]].sum()
    year_totals = expected.groupby("yearid").transform("sum")
    expected["average_runs"] = (
        expected.trips * year_totals.batting_runs / year_totals.trips
    )

    actual = (
        run_values.estimate_batting_runs(warehouse, data.records)
        .toPandas()
        .set_index(SEASON_KEY)
    )
    assert len(actual) == len(expected)
    assert np.allclose(actual.loc[expected.index], expected, equal_nan=True)
    stored = warehouse.open_table(run_values.RUN_VALUES_TABLE).scan()
    assert dict(to_sorted_tuples(stored)) == pytest.approx(
        dict(zip(events, coefficients))
    )


def test_predictions_cover_edge_case_seasons(spark, awkward_dir):
    seasons = pd.read_parquet(Path(awkward_dir) / "player_batting_by_year.parquet")
    seasons["slg"] = seasons.eval("(hits + doubles + 2 * triples + 3 * hr) / ab")
    slg = seasons[seasons.ab >= 100].set_index(SEASON_KEY).slg.dropna().to_dict()
    forecasts = to_sorted_tuples(outlook.next_season_forecast(spark, awkward_dir))
    assert [row[:4] for row in forecasts] == sorted(
        (player, year, value, slg.get((player, year + 1)))
        for (player, year), value in slg.items()
        if year >= 2000
    )
    assert all(math.isfinite(row[-1]) for row in forecasts)

    seasons["was_last"] = seasons.yearid == seasons.groupby(
        "playerid"
    ).yearid.transform("max")
    uncensored = seasons[seasons.yearid.between(2000, seasons.yearid.max() - 3)]
    risks = to_sorted_tuples(outlook.last_season_risk(spark, awkward_dir))
    outcomes = zip(uncensored.playerid, uncensored.yearid, uncensored.was_last)
    assert [row[:3] for row in risks] == sorted(outcomes)
    assert all(0 <= row[-1] <= 1 for row in risks)

    estimates = to_sorted_tuples(
        imputation.impute_sacrifice_flies(spark, awkward_dir), "sf_estimate"
    )
    assert all(0 <= estimate < math.inf for (estimate,) in estimates)
    scores = to_sorted_tuples(anomalies.suspect_seasons(spark, awkward_dir), "score")
    assert len(scores) == len(seasons) and all(
        0 <= score < math.inf for (score,) in scores
    )


def test_scoring_materializes_no_table_with_more_rows_than_input(spark, monkeypatch):
    original_materialize = anomalies.materialize
    row_counts = []

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(anomalies, "materialize", materialize_spy)
    typical_stats = {"games": 150, "ab": 500, "hits": 140, "sb": 10}
    rows = [
        {"playerid": f"p{n // 4}", "yearid": 2000 + n % 4, **typical_stats}
        for n in range(200)
    ]
    # Inject a synthetic data entry error.
    rows[0]["sb"] = 100
    people = make_df(
        spark, layout((TEXT, "playerid"), (INT, "birthyear birthmonth")), []
    )
    scores = anomalies.score_seasons(make_df(spark, BATTING_SCHEMA, rows), people)
    flagged = to_sorted_tuples(
        scores.filter("is_suspect"), *SEASON_KEY, "stat", "observed"
    )
    assert flagged == [("p0", 2000, "sb", 100)]
    assert max(row_counts) == len(rows)


def min_kmeans_cost(points, k):
    rng, costs = np.random.default_rng(11), []
    for restart in range(60):
        centroids = points[rng.choice(len(points), k)]
        if restart % 2:
            centroids[0] = points[np.linalg.norm(points, axis=1).argmax()]
        for _ in range(25):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def assert_well_clustered(points, labels, distances):
    cluster_ids = np.unique(labels)
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert set(cluster_ids) <= {0, 1, 2, 3} and len(cluster_ids) == min(
        4, len(np.unique(points, axis=0))
    )
    assert np.allclose(distances, centroid_distances[labels[:, None] == cluster_ids])
    assert (distances <= centroid_distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert (distances**2).sum() <= 1.03 * min_kmeans_cost(points, 4) + 1e-9


def standardized_profiles(data_dir):
    seasons = pd.read_parquet(Path(data_dir) / "player_batting_by_year.parquet")
    totals = (
        seasons[["playerid", "ab", *profiles.PROFILE_COUNTS]]
        .dropna()
        .groupby("playerid")
        .sum()
    )
    totals = totals[totals.ab >= 1000]
    rates = totals[profiles.PROFILE_COUNTS].div(totals.ab, axis=0)
    return (rates - rates.mean()) / rates.std(ddof=0)


@pytest.mark.parametrize("dataset", ["realistic", "awkward"])
def test_archetypes_and_similar_careers(spark, data, awkward_dir, dataset):
    data_dir = data.folder if dataset == "realistic" else awkward_dir
    expected = standardized_profiles(data_dir)
    points = expected.to_numpy()
    archetypes = (
        profiles.batter_archetypes(spark, data_dir)
        .toPandas()
        .set_index("playerid")
        .sort_index()
    )
    assert archetypes.index.equals(expected.index)
    assert_well_clustered(
        points, archetypes.archetype.to_numpy(), archetypes.distance.to_numpy()
    )

    nearest_distances = np.sort(np.linalg.norm(points[:, None] - points, axis=2))[
        :, 1:6
    ]
    actual = [
        row[-1] for row in to_sorted_tuples(profiles.similar_careers(spark, data_dir))
    ]
    assert np.allclose(actual, nearest_distances.ravel())


@pytest.mark.parametrize(
    "points, sample_points",
    [
        (
            np.vstack(
                [np.random.default_rng(12).normal(size=(600, 2)), [[300.0, 0.0]]]
            ),
            200,
        ),
        (
            np.array(
                [[1.0, 1.0]] * 300 + [[-1.0, -1.0]] * 300 + [[1.0, 0.9], [0.1, 0.1]]
            ),
            20,
        ),
        (np.array([[0.1, 0.7]] * 9 + [[-0.3, 0.2]] * 3), None),
        (np.zeros((5, 2)), None),
    ],
    ids=[
        "one far point",
        "clusters that the sample misses",
        "two distinct points",
        "all alike",
    ],
)
def test_k_means_on_degenerate_points(spark, points, sample_points):
    rows = [
        {"id": f"{n:04}", "vector": point.tolist()} for n, point in enumerate(points)
    ]
    vectors = make_df(spark, layout((TEXT, "id"), (ArrayType(DOUBLE), "vector")), rows)
    result = k_means(vectors, 4, sample_points).toPandas().sort_values("id")
    assert_well_clustered(points, result.cluster.to_numpy(), result.distance.to_numpy())


def test_flags_injected_typos_but_not_clean_seasons(data):
    # Inject synthetic typos: add a tens digit to some single-digit home run counts.
    has_typo = (crc32(concat_ws("", *SEASON_KEY)) % 40 == 0) & (col("hr") < 10)
    has_typo &= (col("runs") > 50) & (col("hits") > 120)
    labeled = data.seasons.withColumn("planted", coalesce(has_typo, lit(False)))
    corrupted = labeled.withColumn("hr", col("hr") + 40 * col("planted").cast("int"))
    scores = anomalies.score_seasons(corrupted, data.people)
    pdf = scores.join(labeled, SEASON_KEY).toPandas()

    errors = pdf[pdf.planted]
    unmodified = pdf[~pdf.planted]
    assert (
        len(errors) >= 10 and (errors.is_suspect & (errors.stat == "hr")).mean() >= 0.9
    )
    assert unmodified[unmodified.broken_rules.isna()].is_suspect.mean() <= 0.01
    assert unmodified[unmodified.hits > unmodified.ab].is_suspect.all()


def test_flags_large_errors_in_every_count_column_even_with_zero_at_bats(data):
    # Inject synthetic typos: add two extra digits to one count in some seasons.
    bucket = crc32(concat_ws("", *SEASON_KEY)) % 400
    typo_columns = {
        name: when(bucket == n, 100 * (coalesce(name, lit(0)) + 4)).otherwise(col(name))
        for n, name in enumerate(COUNTS)
    }
    scores = anomalies.score_seasons(
        data.seasons.withColumns(typo_columns), data.people
    )
    pdf = scores.join(data.seasons.withColumn("draw", bucket), SEASON_KEY).toPandas()

    errors = pdf[pdf.draw < len(COUNTS)]
    unmodified = pdf[pdf.draw >= len(COUNTS)]
    assert errors.draw.nunique() == len(COUNTS) and (errors.ab == 0).sum() >= 10
    assert errors.is_suspect.all()
    assert unmodified[unmodified.broken_rules.isna()].is_suspect.mean() <= 0.01


@pytest.fixture(scope="module")
def odds_in_1990(spark, data_root):
    data = Datasets(spark, str(data_root / "sf0.1"))
    history = data.seasons.filter("yearid <= 1990")
    thresholds = {"hits": [500, 1000, 1500]}
    odds = milestones.estimate_milestone_odds(
        history, data.people, thresholds | {"hr": [50, 100, 200]}
    )
    return data, history, odds


def test_each_player_has_correct_age_and_one_career_length_projection(odds_in_1990):
    data, _, odds = odds_in_1990
    pdf = odds.join(data.people, "playerid", "left").toPandas()
    assert np.allclose(
        pdf.age, 1990 - pdf.birthyear - (pdf.birthmonth > 6), equal_nan=True
    )
    null_age_projections = pdf[pdf.age.isna()].projected_seasons
    assert (
        null_age_projections.notna().mean() > 0.9
        and null_age_projections.dropna().between(0, 15).all()
    )
    assert pdf.groupby("playerid").projected_seasons.nunique(dropna=False).max() == 1


@pytest.mark.parametrize("stat", ["hits", "hr"])
def test_milestone_odds_backtest_from_1990(odds_in_1990, stat):
    data, history, odds = odds_in_1990
    odds = odds.filter(col("stat") == stat)
    final_totals = data.seasons.groupBy("playerid").agg(
        coalesce(F.sum(stat), lit(0)).alias("final"),
        count_if(col("yearid") > 1990).alias("seasons_left"),
    )
    pdf = odds.join(final_totals, "playerid").toPandas().sort_values("milestone")
    assert len(pdf) == 3 * history.filter("yearid = 1990").count()
    assert (pdf.groupby("playerid").chance.diff().dropna() <= 1e-12).all()
    assert (pdf[pdf.career_total >= pdf.milestone].chance == 1).all()

    pending = pdf[pdf.career_total < pdf.milestone]
    reached = pending.final >= pending.milestone
    assert auc(pending.chance, reached) >= 0.88
    assert pending.chance.mean() == pytest.approx(reached.mean(), rel=0.2)
    assert pdf.projected_seasons.mean() == pytest.approx(
        pdf.seasons_left.mean(), rel=0.15
    )
    assert rmse(pdf.projected_total - pdf.final) <= 0.7 * rmse(
        pdf.career_total - pdf.final
    )
