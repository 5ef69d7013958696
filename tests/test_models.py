"""Tests for the models: holdout accuracy, data leakage and edge-case inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockflow.config import NATIONAL_RUN, NEW_YEAR_RUN, MonthRange
from stockflow.definitions import get_query_sql
from stockflow.functions.columns import sums
from stockflow.models import forecasts, places, queries, seasonal, wages, workers
from stockflow.models.decomposition import decompose
from stockflow.sources.tables import Tables
from tests.comparison import assert_matches_sql, assert_same_table, bag, connect_duckdb
from tests.tables import create_df, movement

SHARE_COLUMNS = ["p1", "p2", "p3", "p4", "p5"]


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def error(estimate, actual) -> float:
    return np.abs(estimate - actual).sum()


def override_column_from_2024(movements, column_name: str, value):
    return movements.withColumn(
        column_name,
        F.when(F.col("release_month") > 202312, value).otherwise(F.col(column_name)),
    )


class TestHiringWages:
    def test_returns_finite_prediction_for_every_holdout_hire(self, spark, data_dir):
        result = queries.hiring_wage_model(spark, data_dir)
        holdout = (
            connect_duckdb(data_dir)
            .sql(get_query_sql("on_time_hires"))
            .filter("release_month > 202312")
        )
        assert_same_table(result.drop("predicted").toArrow(), holdout.to_arrow_table())
        assert np.isfinite(result.toPandas().predicted).all()

    def test_outperforms_training_mean_baseline(self, spark, medium_dir):
        hires = connect_duckdb(medium_dir).sql(get_query_sql("on_time_hires")).df()
        training_mean = hires.log_wage[hires.release_month <= 202312].mean()
        pdf = (
            queries.hiring_wage_model(spark, medium_dir)
            .toPandas()
            .dropna(subset="log_wage")
        )
        norm = np.linalg.norm
        assert norm(pdf.predicted - pdf.log_wage) <= 0.75 * norm(
            training_mean - pdf.log_wage
        )

    def test_ignores_holdout_wages_and_predicts_null_without_training_data(
        self, spark, awkward_dir
    ):
        movements = Tables(spark, awkward_dir).movements
        original, altered = (
            wages.predict_hiring_wages(df, 202312).drop("log_wage").toArrow()
            for df in (
                movements,
                override_column_from_2024(movements, "salario", "9000,00"),
            )
        )
        assert_same_table(altered, original)
        untrained = wages.predict_hiring_wages(movements, 201912)
        assert set(bag(untrained.select("predicted"))) == {(None,)}


class TestRace:
    def test_returns_distribution_for_every_holdout_group(self, spark, data_dir):
        result = queries.impute_race(spark, data_dir)
        assert_matches_sql(
            result.drop(*SHARE_COLUMNS), get_query_sql("race_declarations"), data_dir
        )
        shares = result.toPandas()[SHARE_COLUMNS].to_numpy()
        assert (shares > 0).all() and np.allclose(shares.sum(axis=1), 1, atol=1e-9)

    def test_outperforms_class_prior_baseline(self, spark, medium_dir):
        connection = connect_duckdb(medium_dir)
        connection.register(
            "estimates", queries.impute_race(spark, medium_dir).toArrow()
        )
        log_loss, baseline_log_loss = connection.sql("""
            WITH declared AS (FROM movements WHERE feed = 'mov' AND raca BETWEEN 1 AND 5),
            overall AS (SELECT raca, count(*) / sum(count(*)) OVER () AS share
                        FROM declared WHERE release_month <= 202312 GROUP BY raca)
            SELECT avg(-ln([p1, p2, p3, p4, p5][raca])), avg(-ln(share))
            FROM declared d JOIN overall USING (raca) JOIN estimates e
              ON (d.id_municipio, d.grau_instrucao, d.sexo)
                 IS NOT DISTINCT FROM (e.id_municipio, e.grau_instrucao, e.sexo)
            WHERE release_month > 202312
        """).fetchall()[0]
        assert log_loss <= 0.95 * baseline_log_loss

    def test_ignores_holdout_labels_and_is_uniform_without_training_data(
        self, spark, awkward_dir
    ):
        movements = Tables(spark, awkward_dir).movements
        original, altered = (
            workers.impute_race(df, 202312).drop("declared", "undeclared").toArrow()
            for df in (movements, override_column_from_2024(movements, "raca", 4))
        )
        assert_same_table(altered, original)
        assert np.allclose(
            workers.impute_race(movements, 201912).toPandas()[SHARE_COLUMNS], 0.2
        )


class TestSeparationRisk:
    def test_scores_every_link_in_next_census(self, spark, data_dir):
        result = queries.separation_risk_model(spark, data_dir)
        assert_matches_sql(
            result.drop("risk"), get_query_sql("links_to_score"), data_dir
        )
        assert result.toPandas().risk.between(0, 1).all()

    def test_auc_exceeds_chance_and_mean_risk_is_calibrated(self, spark, medium_dir):
        pdf = queries.separation_risk_model(spark, medium_dir).toPandas()
        num_pos = pdf.ended.sum()
        num_neg = (~pdf.ended).sum()
        auc = (pdf.risk.rank()[pdf.ended].sum() - num_pos * (num_pos + 1) / 2) / (
            num_pos * num_neg
        )
        assert auc >= 0.57
        assert abs(pdf.risk.mean() - pdf.ended.mean()) <= 0.03

    def test_ignores_holdout_labels_and_predicts_null_without_training_data(
        self, spark, awkward_dir
    ):
        tables = Tables(spark, awkward_dir)
        altered_flag = F.expr(
            "if(ano = 2022 AND vinculo_ativo_3112 = '1', '0', vinculo_ativo_3112)"
        )

        def predict_risk(links):
            scored = workers.predict_separation_risk(
                links, tables.industry_directory, 2021
            )
            return scored.drop("ended")

        altered = tables.census_links.withColumn("vinculo_ativo_3112", altered_flag)
        assert_same_table(
            predict_risk(altered).toArrow(), predict_risk(tables.census_links).toArrow()
        )
        assert set(bag(predict_risk(altered.where("ano = 2022")).select("risk"))) == {
            (None,)
        }


class TestForecasts:
    def test_hires_forecast_includes_actual_and_prior_year_counts(
        self, spark, data_dir
    ):
        result = queries.hires_forecast(spark, data_dir)
        assert_matches_sql(
            result.drop("forecast"), get_query_sql("hires_to_forecast"), data_dir
        )
        assert result.toPandas().forecast.between(0, 1e9).all()

    @pytest.mark.parametrize("data_dir", ["medium_dir", "large_dir"], indirect=True)
    def test_hires_forecast_outperforms_seasonal_naive_baseline(self, spark, data_dir):
        pdf = queries.hires_forecast(spark, data_dir).toPandas()
        assert error(pdf.forecast, pdf.actual) <= 0.95 * error(
            pdf.last_year, pdf.actual
        )

    def test_late_filing_nowcast_includes_known_and_actual_counts(
        self, spark, data_dir
    ):
        result = queries.late_filing_nowcast(spark, data_dir)
        assert_matches_sql(
            result.drop("predicted"), get_query_sql("late_filing_counts"), data_dir
        )
        pdf = result.toPandas()
        assert (pdf.predicted - pdf.known).between(0, 1e9).all()

    @pytest.mark.parametrize(
        ("data_dir", "bound"),
        [("medium_dir", 0.8), ("large_dir", 0.4)],
        indirect=["data_dir"],
    )
    def test_late_filing_nowcast_outperforms_known_count_baseline(
        self, spark, data_dir, bound
    ):
        pdf = queries.late_filing_nowcast(spark, data_dir).toPandas()
        assert error(pdf.predicted, pdf.actual) <= bound * error(pdf.known, pdf.actual)

    @pytest.mark.parametrize(
        ("predict", "past"),
        [
            (forecasts.forecast_hires, MonthRange(202101, 202312)),
            (forecasts.nowcast_late_filings, 202312),
        ],
    )
    def test_future_releases_do_not_leak_into_predictions(
        self, spark, awkward_dir, predict, past
    ):
        movements = Tables(spark, awkward_dir).movements
        with_future, without_future = (
            predict(df, past).drop("actual").toArrow()
            for df in (movements, movements.where("release_month <= 202312"))
        )
        assert_same_table(without_future, with_future)


@pytest.mark.parametrize("monthly", [6, 60])
def test_state_omitted_from_release_is_treated_as_missing_at_any_volume(spark, monthly):
    training_months = MonthRange(202101, 202312)
    rows = [
        movement(ano_mes=month) for month in training_months if month != 202311
    ] * monthly
    result = forecasts.forecast_hires(
        create_df(spark, "movements", rows), training_months
    )
    assert [row.forecast for row in result.collect()] == pytest.approx([monthly] * 12)


class TestClusters:
    def test_inertia_is_comparable_to_best_of_ten_kmeans_runs(self, spark, large_dir):
        links = connect_duckdb(large_dir).sql(get_query_sql("sectioned_links")).df()
        counts = pd.crosstab(links.id_municipio, links.secao).loc[
            lambda c: c.sum(axis=1) >= 20
        ]
        profiles = counts.div(counts.sum(axis=1), axis=0)

        def squared_distances(labels):
            centroids = profiles.groupby(np.asarray(labels)).mean().to_numpy()
            return ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)

        def compute_kmeans_inertia(seed):
            initial_centroids = profiles.sample(6, random_state=seed).to_numpy()
            labels = (
                ((profiles.to_numpy()[:, None] - initial_centroids) ** 2)
                .sum(axis=2)
                .argmin(axis=1)
            )
            for _ in range(50):
                labels = squared_distances(labels).argmin(axis=1)
            return squared_distances(labels).min(axis=1).sum()

        pdf = (
            queries.municipality_clusters(spark, large_dir)
            .sort("id_municipio")
            .toPandas()
        )
        assert dict(zip(pdf.id_municipio, pdf.links)) == counts.sum(axis=1).to_dict()
        cluster_ids, labels = np.unique(pdf.cluster, return_inverse=True)
        assert len(cluster_ids) == 6 and list(
            pdf.groupby("cluster").id_municipio.min()
        ) == list(cluster_ids)
        assert np.allclose(
            pdf.distance, squared_distances(labels)[np.arange(len(pdf)), labels]
        )
        assert (squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.95
        assert pdf.distance.sum() <= 1.5 * min(map(compute_kmeans_inertia, range(10)))

    def test_excludes_links_without_municipality_or_section(self, spark, awkward_dir):
        links = connect_duckdb(awkward_dir).sql(get_query_sql("sectioned_links")).df()
        counts = links.id_municipio.value_counts()
        result = queries.municipality_clusters(spark, awkward_dir).select(
            "id_municipio", "links"
        )
        assert dict(result.collect()) == counts[counts >= 20].to_dict()

    @pytest.mark.parametrize("kinds", [1, 3, 7])
    def test_returns_one_cluster_per_profile_up_to_six_regardless_of_row_order(
        self, spark, kinds
    ):
        baseline = spark.range(84).selectExpr(
            "id DIV 2 AS id_municipio",
            "string(id % 2) AS secao",
            f"if(id % 2 = 0, 20, 1 + bigint(pow(id DIV 2 % {kinds}, 4))) AS estoque",
        )
        result = places.cluster_municipalities(baseline).toArrow()
        assert len(result["cluster"].unique()) == min(kinds, 6)
        assert_same_table(
            places.cluster_municipalities(baseline.repartition(3)).toArrow(), result
        )


def test_wage_premiums_match_dense_least_squares(spark, awkward_dir):
    hires = connect_duckdb(awkward_dir).sql(get_query_sql("placed_log_wages")).df()
    municipality_dummies, job_dummies = (
        pd.get_dummies(hires[name], dtype=float) for name in hires.columns[:2]
    )
    effects = np.linalg.lstsq(
        np.hstack([municipality_dummies, job_dummies - job_dummies.mean()]),
        hires.log_wage,
    )[0]
    unadjusted_stats = hires.groupby("id_municipio").log_wage.agg(["size", "mean"])
    pdf = (
        queries.municipal_wage_premiums(spark, awkward_dir)
        .sort("id_municipio")
        .toPandas()
    )
    assert dict(zip(pdf.id_municipio, pdf.hires)) == unadjusted_stats["size"].to_dict()
    np.testing.assert_allclose(pdf.mean_log_wage, unadjusted_stats["mean"], atol=1e-9)
    np.testing.assert_allclose(pdf.adjusted_log_wage, effects[: len(pdf)], atol=1e-7)


class TestModelBasedAdjustment:
    MONTHS = np.arange(34)
    EXTRA_DAYS = np.random.default_rng(4).integers(-1, 2, 34).astype(float)

    def test_counts_weekday_holidays_once_and_only_where_observed(
        self, spark, awkward_dir
    ):
        holidays = Tables(spark, awkward_dir).holidays
        months = MonthRange(202203, 202405)
        national, local = seasonal.extra_working_days(holidays, months)
        weekdays, _ = seasonal.extra_working_days(holidays.limit(0), months)

        def get_nonzero_by_month(days):
            return {
                month: extra for month, extra in zip(months, np.round(days, 9)) if extra
            }

        assert weekdays[0] == pytest.approx(23 - 31 * 5 / 7)
        assert get_nonzero_by_month(national - weekdays) == {202205: 0.5, 202305: -0.5}
        local_offsets = {
            municipality_id: get_nonzero_by_month(days)
            for municipality_id, days in local.collect()
        }
        assert local_offsets == {330010: {202203: -1, 202303: 1}}

    @pytest.mark.parametrize("length", [14, 23, 24])
    def test_detects_seasonality_with_at_most_two_years_of_data(self, length):
        seasonality = 400 * np.sin(2 * np.pi * self.MONTHS[:length] / 12)
        counts = (
            np.random.default_rng(5)
            .poisson(1000 + seasonality, (50, length))
            .astype(float)
        )
        _, components = decompose(counts, self.EXTRA_DAYS[:length])
        assert (
            error(components["seasonal"], seasonality)
            <= 0.15 * 50 * np.abs(seasonality).sum()
        )

    @pytest.mark.parametrize("length", [23, 34])
    def test_detects_five_equal_outliers_despite_masking(self, length):
        spikes = 600.0 * np.isin(self.MONTHS[:length], [2, 7, 11, 16, 20])
        counts = (
            np.random.default_rng(6).poisson(1000 + spikes, (50, length)).astype(float)
        )
        _, components = decompose(counts, self.EXTRA_DAYS[:length])
        assert ((components["outlier"] > 300) == (spikes > 0)).all()

    @pytest.mark.parametrize("length", [1, 2, 3, 5])
    def test_components_sum_to_observed_for_very_short_series(self, length):
        counts = (
            np.random.default_rng(7).poisson([[0.0], [2.0], [900.0]], (3, length)) * 1.0
        )
        np.testing.assert_allclose(
            sum(decompose(counts, np.ones(length))[1].values()), counts
        )

    def test_uses_per_series_working_day_regressors(self):
        days = np.random.default_rng(8).integers(-2, 3, (50, 34)).astype(float)
        _, components = decompose(
            np.random.default_rng(9).poisson(2000 + 90 * days) * 1.0, days
        )
        assert (
            error(components["working_days"], 90 * days)
            <= 0.1 * np.abs(90 * days).sum()
        )

    def test_recovers_simulated_effects(self):
        true_effects = {
            "seasonal": 300 * np.sin(2 * np.pi * self.MONTHS / 12),
            "working_days": 90 * self.EXTRA_DAYS,
            "outlier": 1500.0 * (self.MONTHS == 9),
            "level_shift": -800.0 * (self.MONTHS >= 20),
        }
        means = 2000 + 5 * self.MONTHS + sum(true_effects.values())
        counts = np.random.default_rng(0).poisson(means, (200, 34)).astype(float)
        _, components = decompose(counts, self.EXTRA_DAYS)
        for name, effect in true_effects.items():
            assert (
                np.abs(components[name] - effect).mean() <= 0.2 * np.abs(effect).mean()
            ), name

    def test_false_positive_rate_is_low_on_noise_and_sparse_series(self):
        counts = np.random.default_rng(1).poisson(
            [[0.0], [0.1], [3.0], [500.0]] * 100, (400, 34)
        )
        _, components = decompose(counts.astype(float), self.EXTRA_DAYS)
        for name in ("seasonal", "working_days", "outlier", "level_shift"):
            assert components[name].any(axis=1).mean() <= 0.08, name

    def test_selects_log_model_for_multiplicative_seasonality(self):
        means = 500 * np.exp(
            0.08 * self.MONTHS + 0.5 * np.cos(2 * np.pi * self.MONTHS / 12)
        )
        counts = np.random.default_rng(2).poisson(means, (20, 34)).astype(float)
        assert {name.split()[0] for name in decompose(counts, self.EXTRA_DAYS)[0]} == {
            "log"
        }

    @pytest.mark.parametrize(
        "run", [NATIONAL_RUN, NEW_YEAR_RUN], ids=["december", "january"]
    )
    def test_removes_seasonality_from_aggregate_of_sparse_series(self, spark, run):
        length = len(run.months)
        means = 0.5 * (1 + 0.4 * np.sin(2 * np.pi * self.MONTHS[:length] / 12))
        counts = np.random.default_rng(3).poisson(means, (3000, length)).ravel()
        years, months = np.divmod(np.tile(list(run.months), 3000), 100)
        panel = dict(
            k=np.arange(3000).repeat(length), ano=years, mes=months, admitido=counts
        )
        df = spark.createDataFrame(pa.table(panel)).withColumn("demitido", F.lit(0))
        result = seasonal.adjust_flows(df, run, ["k"], create_df(spark, "holidays", []))
        totals = (
            result.groupBy("ano", "mes").agg(*sums("observed", "adjusted")).toPandas()
        )
        assert totals["adjusted"].std() <= 0.15 * totals["observed"].std()

    def test_covers_every_series_and_components_sum_to_observed(self, spark, data_dir):
        result = queries.model_based_seasonal_adjustment(spark, data_dir).toArrow()
        observed = (
            connect_duckdb(data_dir)
            .sql(get_query_sql("industry_flow_series"))
            .to_arrow_table()
        )
        assert_same_table(result.select(range(6)), observed)
        pdf = result.to_pandas()
        components = pdf[list(seasonal.COMPONENTS)]
        assert np.isfinite(components).all(axis=None)
        np.testing.assert_allclose(components.sum(axis=1), pdf.observed, atol=1e-4)
        removed_effects = pdf.seasonal + pdf.working_days
        np.testing.assert_allclose(
            pdf.adjusted + removed_effects, pdf.observed, atol=1e-4
        )
