"""Tests for the models against brute-force solutions, ground truth and held-out data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from mixfacts import Rules
from mixfacts.columns import DATE
from mixfacts.definitions import prepend_dependencies, get_sql_definition
from mixfacts.errors import ConfigurationError
from mixfacts.models import (
    budget_mix,
    curves,
    forecast,
    potential,
    propensity,
    queries,
    response,
)
from mixfacts.models.panel import DRIVERS, RESPONSE, compute_adstock
from tests.compare import assert_same_table, collect_sorted_rows, run_sql
from tests.tables import SATURDAY, make_df, make_input_df

RULES = Rules()
WEEKLY_SCHEMA = "region string, product string, week date"
CELLS_SCHEMA = (
    "product string, region string, tactic string, spend double, contribution double, "
    "ceiling double, saturation array<double>"
)


def week(offset):
    return SATURDAY + timedelta(weeks=int(offset))


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(scores, labels):
    positive_ranks = scores.rank()[labels]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (~labels).sum()


def test_adstock_decays_through_inactive_weeks_without_truncation(spark):
    fact_rows = [
        {"value": 8},
        {"day": week(3), "value": None},
        {"day": week(2000), "value": 1},
    ]
    adstock_df = compute_adstock(
        make_input_df(spark, "competitor_tv", *fact_rows), RULES, 0.5
    )
    rows = collect_sorted_rows(adstock_df, "week", "execution", "adstock")
    assert [row[1:] for row in rows[:5]] == [(8, 8), (0, 4), (0, 2), (0, 1), (0, 0.5)]
    assert rows[500] == (week(500), 0, 8 * 0.5**500)
    assert len(rows) == 2001 and rows[-1][1:] == (1, 1)


def test_driver_constant_within_regions_gets_zero_coefficient(spark):
    columns_ddl = ", ".join(f"{name} double" for name in (*DRIVERS, RESPONSE))
    rows = [
        (region, "AM", week(n), level, float(n), 0.0, 0.0, 2.0 * n)
        for region, level in (("R1", 0.1), ("R2", 0.7))
        for n in range(30)
    ]
    fitted = response.fit_ridge(
        make_df(spark, f"{WEEKLY_SCHEMA}, {columns_ddl}", rows), penalty=1
    )
    coefficients = dict(
        collect_sorted_rows(response.summarize_model(fitted), "driver", "coefficient")
    )
    assert coefficients["detailing"] == 0 and coefficients["tv_grp"] > 0


def response_curve(spend, retention, half_saturation, ceiling):
    adstock = np.convolve(spend, (1 - retention) * retention ** np.arange(len(spend)))[
        : len(spend)
    ]
    return ceiling * adstock / (adstock + half_saturation)


def test_known_curves_are_recovered_and_predict_held_out_weeks(spark):
    rng = np.random.default_rng(5)
    train_weeks, holdout_weeks = 130, 26
    retentions = {"tv": 0.6, "mail": 0.0, "idle": 0.5}
    shares = {"tv": 0.3, "mail": 0.1, "idle": 0}
    panel_rows, spend_rows, ground_truth = [], [], {}
    for i in range(12):
        region, base_volume, responsiveness = (
            f"R{i}",
            400 * (1 + i % 3),
            1.4 if i < 6 else 0.6,
        )
        for tactic, retention in retentions.items():
            is_active = rng.random(train_weeks + holdout_weeks) < 0.3
            spend = base_volume * rng.exponential(size=len(is_active)) * is_active
            effect = response_curve(
                spend,
                retention,
                0.6 * base_volume,
                base_volume * shares[tactic] * responsiveness,
            )
            ground_truth[region, tactic] = spend, effect
            spend_rows += [
                (region, "AM", week(n), tactic, spend[n])
                for n in np.flatnonzero(is_active)
            ]
        expected = base_volume + sum(
            ground_truth[region, tactic][1] for tactic in retentions
        )
        volume = expected + rng.normal(0, 0.2 * np.sqrt(base_volume), len(expected))
        panel_rows += [
            (region, "AM", week(n), volume[n], 0.0) for n in range(train_weeks)
        ]
    panel_rows += [("no spend", "AM", week(n), 1.0, 0.0) for n in range(train_weeks)]
    panel_rows += [
        ("R0", "unpromoted", week(0), 3.0, np.nan),
        ("R0", "unsold", week(0), 0.0, 0.0),
    ]
    spend_rows += [
        ("no spend", "AM", week(n), "refund", x) for n, x in enumerate((-5.0, np.nan))
    ]

    fitted_pdf = to_pandas(
        curves.fit_curves(
            make_df(
                spark,
                f"{WEEKLY_SCHEMA}, {RESPONSE} double, competitor_grp double",
                panel_rows,
            ),
            make_df(spark, f"{WEEKLY_SCHEMA}, tactic string, spend double", spend_rows),
        )
    )
    baselines = fitted_pdf[fitted_pdf["tactic"].isna()].set_index(
        ["product", "region"]
    )["contribution"]
    assert (
        baselines["AM", "no spend"] == train_weeks
        and baselines["unpromoted", "R0"] == 3
    )
    assert (fitted_pdf["r_squared"] > 0.9).sum() == 12
    assert (
        fitted_pdf["held_out_error"].mean() < 0.1 * fitted_pdf["base_only_error"].mean()
    )
    assert fitted_pdf["spend"].sum() == pytest.approx(
        np.nansum([row[-1] for row in spend_rows])
    )

    tactics_pdf = (
        fitted_pdf.dropna(subset="tactic").set_index(["tactic", "region"]).sort_index()
    )
    for tactic in ("tv", "mail"):
        (retention,) = set(tactics_pdf.loc[tactic, "retention"])
        assert retention == pytest.approx(retentions[tactic], abs=0.02)
        for region, row in tactics_pdf.loc[tactic].iterrows():
            spend, effect = ground_truth[region, tactic]
            curve_params = row["retention"], row["half_saturation"], row["ceiling"]
            predicted = response_curve(spend, *curve_params)
            assert predicted[train_weeks:].sum() == pytest.approx(
                effect[train_weeks:].sum(), rel=0.2
            )
            assert row["contribution"] == pytest.approx(predicted[:train_weeks].sum())
            lift = (
                response_curve(1.0001 * spend, *curve_params)[:train_weeks].sum()
                / row["contribution"]
                - 1
            )
            assert row["elasticity"] == pytest.approx(lift / 0.0001, rel=1e-3)
    contributions = tactics_pdf["contribution"].groupby("tactic").sum()
    assert contributions["idle"] < 0.03 * contributions["tv"]


def test_spend_uncorrelated_with_sales_has_low_contribution(spark):
    rng = np.random.default_rng(11)
    keys = [
        (f"R{region}", "AM", week(offset))
        for region in range(10)
        for offset in range(100)
    ]
    panel_rows = [(*key, float(rng.poisson(5)), 0.0) for key in keys]
    spend_rows = [
        (*key, f"tactic {n}", rng.exponential()) for key in keys for n in range(12)
    ]
    fitted_pdf = to_pandas(
        curves.fit_curves(
            make_df(
                spark,
                f"{WEEKLY_SCHEMA}, {RESPONSE} double, competitor_grp double",
                panel_rows,
            ),
            make_df(spark, f"{WEEKLY_SCHEMA}, tactic string, spend double", spend_rows),
        )
    )
    assert (
        fitted_pdf.dropna(subset="tactic")["contribution"].sum()
        < 0.1 * fitted_pdf["contribution"].sum()
    )


def test_optimized_mix_matches_greedy_allocation(spark):
    spend, ceiling = np.array(
        [(100.0, 50), (200, 190), (50, 20), (80, 0), (10, 90), (60, 45)]
    ).T
    saturation = np.random.default_rng(2).random((len(spend), 5)) ** 2

    def predict_volume(allocation):
        scaled = (allocation / spend)[:, None] * saturation
        return ceiling * (scaled / (1 - saturation + scaled)).sum(axis=1)

    greedy, step = spend / 2, 0.01
    for _ in range(round(spend.sum() / 2 / step)):
        gains = np.where(
            greedy + step <= 2 * spend + 1e-9,
            predict_volume(greedy + step) - predict_volume(greedy),
            -1,
        )
        greedy[gains.argmax()] += step

    cells = zip(spend, predict_volume(spend), ceiling, saturation)
    rows = [("AM", f"R{i}", "tv", *cell) for i, cell in enumerate(cells)]
    mix = budget_mix.reallocate_spend(make_df(spark, CELLS_SCHEMA, rows), 0.5, 2)
    mix = to_pandas(mix).sort_values("region")
    assert mix["optimal_spend"].to_numpy() == pytest.approx(greedy, abs=2 * step)
    assert mix["optimal_volume"].sum() >= predict_volume(greedy).sum() - 1e-6
    assert mix["optimal_volume"].to_numpy() == pytest.approx(
        predict_volume(mix["optimal_spend"].to_numpy())
    )


def test_reallocation_preserves_budget_when_surplus_has_no_return(spark):
    rows = [("AM", "R1", "tv", 10, 5, 10, [0.5]), ("AM", "R2", "tv", 1000, 0, 0, [0.5])]
    rows += [
        ("AM", "in credit", "tv", -3, 1, 2, [0.5]),
        ("AM", "no curve", "tv", 7, 0, 0, None),
    ]
    cells_df = make_df(spark, CELLS_SCHEMA, rows)
    mix = dict(
        collect_sorted_rows(
            budget_mix.reallocate_spend(cells_df, 0.5, 2), "region", "optimal_spend"
        )
    )
    assert mix == pytest.approx({"R1": 20, "R2": 990, "in credit": -3, "no curve": 7})
    assert budget_mix.reallocate_spend(cells_df.limit(0), 0.5, 2).isEmpty()
    with pytest.raises(ConfigurationError):
        budget_mix.reallocate_spend(cells_df, 1.5, 2)


def test_optimized_budget_satisfies_optimality_conditions(usual):
    mix = to_pandas(queries.optimize_budget_mix(usual.spark, usual))
    expected_total = pytest.approx(usual.spend.agg(F.sum("value")).first()[0], rel=1e-9)
    assert (
        mix["optimal_spend"].sum() == expected_total
        and mix["current_spend"].sum() == expected_total
    )
    assert mix["optimal_volume"].sum() > mix["current_volume"].sum()
    spend_ratio = mix["optimal_spend"] / mix["current_spend"]
    below_cap = mix[spend_ratio < 2 - 1e-9]
    above_floor = mix[spend_ratio > 0.5 + 1e-9]
    assert (
        below_cap["marginal_return"].max()
        <= 1.0001 * above_floor["marginal_return"].min() + 1e-12
    )


def test_forecast_error_is_within_tolerance_of_recent_mean_baseline(model, folder):
    forecast_pdf = to_pandas(queries.forecast_regional_volume(model.spark, model))
    series_sql = prepend_dependencies("""
-- uses: weekly_sell_out
SELECT region, product,
       coalesce(sum(volume) FILTER (DATE '2022-12-31' - week BETWEEN 0 AND 175), 0) / 26 AS recent,
       coalesce(sum(volume) FILTER (week BETWEEN '2023-01-07' AND '2023-04-01'), 0) AS coming
FROM weekly_sell_out
WHERE channel_code IN ('cbrx', 'nbrx_old')
GROUP BY ALL
HAVING min(week) <= '2022-12-31'
""")
    series_pdf = run_sql(series_sql, folder).to_pandas()
    assert len(forecast_pdf) == 13 * len(series_pdf) and forecast_pdf[
        "week"
    ].min() == date(2023, 1, 7)
    assert forecast_pdf["actual"].sum() == pytest.approx(series_pdf["coming"].sum())
    assert (
        np.isfinite(forecast_pdf["forecast"]).all()
        and (forecast_pdf["forecast"] >= 0).all()
    )
    joined_pdf = forecast_pdf.merge(series_pdf)
    sse = (
        joined_pdf[["forecast", "recent"]].sub(joined_pdf["actual"], axis=0) ** 2
    ).sum()
    assert sse["forecast"] <= 1.1 * sse["recent"]


def test_forecast_follows_trend_without_data_leakage(spark):
    def run_forecast(future_volume):
        volumes = [100.0 + offset for offset in range(104)] + [future_volume] * 4
        rows = [
            ("R1", "AM", week(offset), volume) for offset, volume in enumerate(volumes)
        ]
        weekly_df = make_df(
            spark,
            f"{WEEKLY_SCHEMA}, volume double",
            [*rows, ("new", "AM", week(104), future_volume)],
        )
        forecast_df = forecast.forecast_weeks(weekly_df, lit(week(103)), horizon=4)
        return forecast_df.drop("actual").toArrow()

    result = run_forecast(0.0)
    assert_same_table(run_forecast(1e6), result)
    assert all(
        baseline < predicted < 208
        for predicted, baseline in collect_sorted_rows(result, "forecast", "baseline")
    )


@pytest.mark.parametrize("overloaded_week", [40, 95])
def test_forecast_ignores_isolated_spikes(spark, overloaded_week):
    volumes = {
        (region, "AM", week(n)): 10.0 for region in ("R1", "R2") for n in range(100)
    }
    volumes["R1", "AM", week(overloaded_week)] = volumes["R1", "stray", week(40)] = 1e6
    weekly_df = make_df(
        spark,
        f"{WEEKLY_SCHEMA}, volume double",
        [(*key, v) for key, v in volumes.items()],
    )
    forecast_df = forecast.forecast_weeks(weekly_df, lit(week(99)), horizon=1)
    predictions = [
        predicted
        for _, predicted in collect_sorted_rows(forecast_df, "product", "forecast")
    ]
    assert predictions == pytest.approx([10, 10, 0])
    assert forecast.find_isolated_spikes(weekly_df, lit(week(99))).count() == 2


def test_forecast_treats_launch_as_level_shift(spark):
    rng, rows = np.random.default_rng(4), []
    for age_weeks in (1, 3, 13, 30, 52):
        volumes = [2.0] * (156 - age_weeks) + list(
            30 + rng.normal(0, 1, age_weeks + 13)
        )
        rows += [
            ("R1", f"aged {age_weeks}", week(offset), v)
            for offset, v in enumerate(volumes)
        ]
    weekly_df = make_df(spark, f"{WEEKLY_SCHEMA}, volume double", rows)
    forecast_pdf = to_pandas(
        forecast.forecast_weeks(weekly_df, lit(week(155)), horizon=13)
    )
    errors = forecast_pdf[["forecast", "baseline"]].sub(forecast_pdf["actual"], axis=0)
    sse = (errors**2).groupby(forecast_pdf["product"]).sum()
    assert len(sse) == 5 and (sse["forecast"] <= 1.1 * sse["baseline"]).all()


def test_forecast_raises_on_infinite_volume(spark):
    weekly_df = make_df(
        spark, f"{WEEKLY_SCHEMA}, volume double", [("R1", "AM", week(0), np.inf)]
    )
    with pytest.raises(PySparkException, match="volume of Infinity"):
        forecast.forecast_weeks(weekly_df, lit(week(0)), horizon=1).collect()


def test_cluster_cutoff_minimizes_within_cluster_sum_of_squares(model, folder):
    clustered = queries.cluster_prescriber_potential(model.spark, model).toArrow()
    active_prescribers = run_sql(get_sql_definition("active_prescribers"), folder)
    assert_same_table(clustered.drop_columns("cluster"), active_prescribers)
    for _, product_pdf in clustered.to_pandas().groupby("product"):
        x, is_high = (
            np.log1p(product_pdf["volume"].to_numpy()),
            (product_pdf["cluster"] == "high").to_numpy(),
        )

        def compute_inertia(mask, x=x):
            return sum(
                cluster.var() * len(cluster)
                for cluster in (x[mask], x[~mask])
                if len(cluster)
            )

        assert compute_inertia(is_high) == pytest.approx(
            min(compute_inertia(x > cutoff) for cutoff in np.unique(x))
        )
        assert (
            is_high.any() == (len(np.unique(x)) > 1)
            and (x[is_high] > x[~is_high].max()).all()
        )


def test_fitted_cutoffs_assign_clusters_to_new_prescribers(spark):
    schema = "product string, volume double"
    training_df = make_df(
        spark, schema, [("AM", 1.0), ("AM", 2.0), ("AM", 90.0), ("NP", 5.0)]
    )
    new_df = make_df(
        spark, schema, [("AM", 1.5), ("AM", 70.0), ("NP", 5.0), ("P3", 1.0)]
    )
    assert collect_sorted_rows(
        potential.assign_clusters(new_df, potential.fit_cutoffs(training_df))
    ) == [
        ("AM", 70, "high"),
        ("AM", 1.5, "low"),
        ("NP", 5, "low"),
        ("P3", 1, None),
    ]


def test_propensity_beats_constant_baseline_on_held_out_quarter(model, folder):
    scored = queries.score_prescriber_propensity(model.spark, model).toArrow()
    labels_sql = """
        SELECT hcp_id, internal_product_code AS product,
               count(*) FILTER (
                   period_start BETWEEN '2023-01-01' AND '2023-03-31'
                   AND contains(channel_code, 'nbrx') AND volume > 0 AND NOT isnan(volume)
               ) > 0 AS wrote_new,
               count(sale) FILTER (year(period_start) = 2022) AS lines
        FROM (SELECT 1 AS sale, * FROM sell_out UNION ALL BY NAME FROM field_activity)
        WHERE hcp_id IS NOT NULL AND product IS NOT NULL
        GROUP BY ALL
        HAVING bool_or(year(period_start) = 2022)
    """
    ground_truth = run_sql(labels_sql, folder)
    assert_same_table(scored.drop_columns("score"), ground_truth.drop_columns("lines"))
    scored_pdf = scored.to_pandas().merge(ground_truth.to_pandas())
    labels = scored_pdf["wrote_new"]
    assert scored_pdf["score"].between(0, 1).all()
    assert (
        area_under_roc(scored_pdf["score"], labels)
        >= area_under_roc(scored_pdf["lines"], labels) - 0.03
    )
    assert ((scored_pdf["score"] - labels) ** 2).mean() < labels.var(ddof=0)


def test_propensity_has_no_data_leakage_and_reports_metrics(usual):
    as_of = date(2023, 1, 1)

    def fit_and_score(condition):
        input_dfs = (
            usual.inputs[table].where(condition)
            for table in ("sell_out", "field_activity")
        )
        training_df, scoring_df = propensity.build_feature_snapshots(
            *input_dfs, RULES, as_of
        )
        return propensity.score(scoring_df, propensity.fit_weights(training_df))

    scored_df = fit_and_score(lit(True))
    assert_same_table(
        fit_and_score(col(DATE) < as_of).drop("wrote_new"), scored_df.drop("wrote_new")
    )
    scored_pdf = to_pandas(scored_df)
    labels = scored_pdf["wrote_new"]
    baseline_metrics, model_metrics = (
        row[1:] for row in collect_sorted_rows(propensity.evaluate_model(scored_df))
    )
    expected = (
        area_under_roc(scored_pdf["score"], labels),
        ((scored_pdf["score"] - labels) ** 2).mean(),
    )
    assert model_metrics == pytest.approx(expected, abs=1e-3)
    expected = area_under_roc(scored_pdf["sales_last_year"], labels), labels.var(ddof=0)
    assert baseline_metrics == pytest.approx(expected)


def test_propensity_converges_with_heavily_replicated_examples(usual):
    input_dfs = usual.inputs["sell_out"], usual.inputs["field_activity"]
    training_df, _ = propensity.build_feature_snapshots(
        *input_dfs, RULES, date(2023, 1, 1)
    )
    replicated_df = training_df.withColumn("copy", explode(sequence(lit(1), lit(2000))))
    scored_pdf = to_pandas(
        propensity.score(training_df, propensity.fit_weights(replicated_df))
    )
    assert scored_pdf["score"].mean() == pytest.approx(
        scored_pdf["wrote_new"].mean(), abs=1e-3
    )


@pytest.mark.parametrize("day", [date(2022, 2, 5), date(2022, 12, 3)])
def test_propensity_is_constant_when_training_data_lacks_a_class(spark, model_of, day):
    scored_df = queries.score_prescriber_propensity(
        spark, model_of(sell_out=[{"day": day}])
    )
    ((score,),) = collect_sorted_rows(scored_df, "score")
    assert 0 < score <= 0.5
