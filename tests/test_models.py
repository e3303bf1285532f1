"""Tests for model quality on the held-out year, training data edge cases and data leakage."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from almoner.models import forecast, labels, portfolios, themes
from almoner.operators.tagging import assign_goals
from almoner.schema import AMOUNT, DONOR, ISO3, MARKERS, SECTOR, YEAR
from almoner.sources.csv_tables import read_csv
from tests.builders import make_prepared_grants
from tests.comparing import assert_tables_equal, expected


def report(workspace, name):
    return read_csv(workspace.spark, workspace.path("reports", name)).first()


def area_under_roc(y_true, y_score):
    y_true = y_true.astype(bool)
    positives = y_true.sum()
    negatives = (~y_true).sum()
    return (
        (y_score.rank()[y_true].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_goal_model_outperforms_manual_mapping_baseline(
    spark, sample_folder, workspace
):
    def f1_score(pairs):
        return (
            2
            * sum(len(set(a) & set(b)) for a, b in pairs)
            / sum(len(a) + len(b) for a, b in pairs)
        )

    predictions = labels.predict_goals(
        spark, sample_folder, workspace.folder
    ).toPandas()
    grants = expected(
        sample_folder, "grants_with_goals", f"parsed.declared, inferred, {YEAR}"
    ).to_pylist()
    baseline_pairs = [
        (row["declared"], row["inferred"])
        for row in grants
        if row["declared"] and (row[YEAR] or 0) >= 2023
    ]
    test_set = predictions[predictions.split == "test"]
    model_pairs = list(
        zip(
            test_set.declared_goals.str.split(";"),
            test_set.predicted_goals.str.split(";"),
        )
    )

    assert predictions.split.value_counts().to_dict() == {
        "test": len(baseline_pairs),
        "unlabelled": sum(not row["declared"] for row in grants),
    }
    assert predictions.predicted_goals.str.fullmatch(r"\d+(;\d+)*").all()
    assert f1_score(model_pairs) > f1_score(baseline_pairs)
    assert report(workspace, "goal_model") == pytest.approx(
        (len(baseline_pairs), f1_score(model_pairs), f1_score(baseline_pairs))
    )
    assert Path(workspace.path("models", "goals")).is_dir()


def test_sector_model_halves_majority_class_baseline_errors(
    spark, sample_folder, workspace
):
    predictions = labels.predict_sector(
        spark, sample_folder, workspace.folder
    ).toPandas()
    grants = expected(sample_folder, "cleaned_grants", f"{SECTOR}, {YEAR}").to_pandas()
    training_labels = grants[~(grants[YEAR] >= 2023)][SECTOR].dropna()
    test_set = predictions[predictions.split == "test"]
    error_count = (test_set[SECTOR] != test_set.predicted_sector).sum()

    assert len(predictions) == len(grants) - len(training_labels)
    assert predictions.predicted_sector.isin(training_labels).all()
    assert error_count <= (test_set[SECTOR] != training_labels.mode()[0]).sum() / 2
    assert report(workspace, "sector_model").errors == error_count


def test_marker_model_meets_auc_threshold(spark, sample_folder, workspace):
    predictions = labels.predict_markers(
        spark, sample_folder, workspace.folder
    ).toPandas()
    grants = expected(sample_folder, "enrich_main_table").to_pandas()
    training_pair_count = (
        grants[~(grants[YEAR] >= 2023)][list(MARKERS)].isin([0, 1, 2]).to_numpy().sum()
    )
    test_set = predictions[predictions.split == "test"]
    auc = area_under_roc(test_set.targeted, test_set.probability)

    assert len(predictions) == len(grants) * len(MARKERS) - training_pair_count
    assert predictions.probability.between(0, 1).all()
    assert auc >= 0.7
    assert report(workspace, "markers_model").area_under_roc == pytest.approx(
        auc, abs=0.005
    )


def test_delivery_model_meets_auc_threshold(spark, sample_folder, workspace):
    predictions = labels.under_delivery_risk(
        spark, sample_folder, workspace.folder
    ).toPandas()
    auc = area_under_roc(predictions.under_delivered, predictions.risk)
    assert predictions.risk.between(0, 1).all()
    assert auc >= 0.62
    assert report(workspace, "delivery_model").area_under_roc == pytest.approx(
        auc, abs=0.005
    )


@pytest.mark.parametrize(
    "first_year", ["2022", "2023"], ids=["one training row", "no training row"]
)
def test_models_handle_minimal_or_empty_training_data(
    spark, odd, workspace, first_year
):
    columns = ["year", "sdg_focus", SECTOR, "nutrition", AMOUNT, "usd_commitment_defl"]
    grants = make_prepared_grants(
        spark,
        columns,
        [
            (first_year, "1.1", "Water", "0", 1.0, "2"),
            ("2023", "5.1", "Care", "1", 1.0, "1"),
        ],
    )
    sectors = {
        row.predicted_sector
        for row in labels.predict_sectors(grants, workspace).collect()
    }
    assert sectors == ({"Water"} if first_year == "2022" else {None})
    assert all(
        row.predicted_goals
        for row in labels.goal_predictions(grants, odd.goal_maps(), workspace).collect()
    )
    assert all(
        0 <= row.risk <= 1
        for row in labels.predict_delivery_risks(grants, workspace).collect()
    )
    markers = labels.marker_predictions(
        assign_goals(grants, odd.goal_maps()), workspace
    )
    assert all(0 <= row.probability <= 1 for row in markers.collect())


def test_segments_are_compact_and_centroids_are_stored(spark, sample_folder, workspace):
    grants = expected(
        sample_folder, "cleaned_grants", f"{DONOR}, {SECTOR}, {AMOUNT}"
    ).to_pandas()
    sector_funding = grants.query(f"{AMOUNT} > 0").pivot_table(
        AMOUNT, DONOR, SECTOR, "sum", fill_value=0
    )
    profiles = sector_funding.div(sector_funding.sum(axis=1), axis=0)
    assignments = (
        portfolios.donor_segments(spark, sample_folder, workspace.folder)
        .toPandas()
        .set_index(DONOR)
        .sort_index()
    )
    centroids = profiles.groupby(assignments.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == list(range(8))
    np.testing.assert_allclose(assignments.funding, sector_funding.sum(axis=1))
    np.testing.assert_allclose(
        assignments.distance,
        distances[np.arange(len(assignments)), assignments.segment],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == assignments.segment).mean() >= 0.95
    assert (assignments.distance**2).sum() <= 0.75 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    stored_profiles = workspace.table("segment_profiles").read().toPandas()
    assert (
        stored_profiles.groupby("segment").donor_count.first().to_dict()
        == assignments.segment.value_counts().to_dict()
    )
    np.testing.assert_allclose(
        stored_profiles.pivot_table("mean_share", "segment", SECTOR, fill_value=0),
        centroids,
    )


def test_models_handle_high_cardinality_sectors(spark, workspace):
    rows = [
        (f"donor {i % 40}", f"sector {i}", f"a{i} b{i}", year, 1.0)
        for i in range(3000)
        for year in ("2022", "2023")
    ]
    grants = make_prepared_grants(
        spark, [DONOR, SECTOR, "project_title", "year", AMOUNT], rows
    )
    predictions = labels.predict_sectors(grants, workspace).collect()
    assert len(predictions) == 3000 and all(
        row.predicted_sector == row[SECTOR] for row in predictions
    )

    # Each donor funds 75 sectors exclusively, so its distance to the centroid depends only on the segment size.
    assignments = portfolios.segment_donors(grants, workspace).toPandas()
    segment_sizes = assignments.groupby("segment")[DONOR].transform("count")
    assert len(assignments) == 40
    np.testing.assert_allclose(
        assignments.distance, np.sqrt((1 - 1 / segment_sizes) / 75), atol=1e-9
    )


def test_segmentation_separates_donors_with_high_and_low_frequency_sectors(
    spark, workspace
):
    # Eight donor groups have one main sector each. By donor count, 508 low-value sectors rank between the first and last four.
    donor_groups = np.repeat(np.arange(8), [60, 60, 60, 60, 20, 20, 20, 20])
    shares = np.zeros((len(donor_groups), 516))
    shares[np.arange(len(donor_groups)), donor_groups] = 1
    for sector in range(8, 516):
        shares[
            np.random.default_rng(sector).choice(len(donor_groups), 30, replace=False),
            sector,
        ] = 1e-4
    rows = [
        (f"{donor:03}", f"sector {sector}", shares[donor, sector])
        for donor, sector in np.argwhere(shares)
    ]
    grants = make_prepared_grants(spark, [DONOR, SECTOR, AMOUNT], rows)
    assignments = (
        portfolios.segment_donors(grants, workspace).toPandas().sort_values(DONOR)
    )

    shares /= shares.sum(axis=1, keepdims=True)
    assert set(assignments.segment) == set(range(8))
    centroids = np.stack(
        [shares[assignments.segment == segment].mean(axis=0) for segment in range(8)]
    )
    assert (
        np.linalg.norm(shares[:, None] - centroids, axis=2).argmin(axis=1)
        == assignments.segment
    ).all()
    assert (assignments.distance**2).sum() <= 0.01 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()


def test_segmentation_handles_fewer_profiles_than_segments(spark, workspace):
    grants = make_prepared_grants(
        spark,
        [DONOR, SECTOR, AMOUNT],
        [("a", "Care", 1.0), ("b", "Care", 7.0), ("c", "Water", 1e-12)],
    )
    assignments = {
        row[DONOR]: row
        for row in portfolios.segment_donors(grants, workspace).collect()
    }
    assert (
        assignments["a"].segment == assignments["b"].segment != assignments["c"].segment
    )
    assert [row.distance for row in assignments.values()] == [0, 0, 0]


def test_recommendations_exclude_funded_countries_and_outperform_random_baseline(
    spark, sample_folder, workspace
):
    grants = expected(
        sample_folder, "coded_grants", f"{DONOR}, {ISO3}, {YEAR}, {AMOUNT}"
    ).to_pandas()
    grants = grants.dropna().query(f"{AMOUNT} > 0")
    history, holdout = (
        grants.query(f"{YEAR} {op} 2023").groupby(DONOR)[ISO3].agg(set)
        for op in ("<", ">=")
    )
    recommendations = (
        portfolios.recommend_countries(spark, sample_folder, workspace.folder)
        .toPandas()
        .sort_values("position")
    )
    hits = baseline_hits = 0
    for donor, funded_countries in history.items():
        top_k = recommendations[recommendations[DONOR] == donor]
        candidates = set().union(*history) - funded_countries
        assert list(top_k.position) == list(range(1, min(5, len(candidates)) + 1))
        assert (
            top_k.score.is_monotonic_decreasing
            and top_k[ISO3].is_unique
            and set(top_k[ISO3]) <= candidates
        )
        hits += top_k[ISO3].isin(holdout.get(donor, ())).sum()
        baseline_hits += (
            len(candidates & holdout.get(donor, set()))
            * len(top_k)
            / max(1, len(candidates))
        )

    assert hits >= 2 * baseline_hits
    assert report(workspace, "recommendation_hits")[1:] == pytest.approx(
        (hits, baseline_hits)
    )


def test_forecasts_outperform_previous_year_baseline(spark, sample_folder, workspace):
    grants = expected(
        sample_folder, "coded_grants", f"{ISO3}, {SECTOR}, {YEAR}, {AMOUNT}"
    ).to_pandas()
    yearly_funding = grants.groupby([ISO3, SECTOR, YEAR])[AMOUNT].sum().unstack()
    forecasts = forecast.forecast_funding(
        spark, sample_folder, workspace.folder
    ).toPandas()
    forecasts = forecasts.set_index([ISO3, SECTOR]).sort_index()
    for target_year in (2023, 2024):
        series_with_history = yearly_funding[
            yearly_funding.loc[:, yearly_funding.columns < target_year]
            .notna()
            .any(axis=1)
        ].fillna(0)
        rows = forecasts[forecasts.target_year == target_year]
        assert rows.index.equals(series_with_history.index)
        np.testing.assert_allclose(
            rows.previous_funding, series_with_history[target_year - 1], atol=1e-9
        )
        np.testing.assert_allclose(
            rows.actual_funding,
            series_with_history[2023] if target_year == 2023 else np.nan,
            atol=1e-9,
        )

    test_set = forecasts[forecasts.target_year == 2023]
    mae, baseline_mae = (
        (test_set[column] - test_set.actual_funding).abs().mean()
        for column in ("forecast", "previous_funding")
    )
    assert (forecasts.forecast >= 0).all()
    assert mae <= 0.97 * baseline_mae
    assert 0.5 <= test_set.forecast.sum() / test_set.actual_funding.sum() <= 2
    assert report(workspace, "forecast_errors")[1:3] == pytest.approx(
        (mae, baseline_mae)
    )


def test_forecast_has_no_target_year_leakage(odd):
    grants = odd.cleaned(codes=True)
    forecasts = (
        forecast.funding_forecasts(df)
        for df in (grants, grants.where(F.col(YEAR) < 2023))
    )
    assert_tables_equal(
        *(
            df.where(F.col("target_year") == 2023).drop("actual_funding")
            for df in forecasts
        )
    )


def test_clustering_untagged_grants_suggests_correct_goals(spark, odd):
    rng = np.random.default_rng(0)
    topics = {
        3: "nurse vaccine clinic fever",
        4: "teacher pupil school book",
        6: "well pump pipe latrine",
    }
    rows = [(None, None, "withheld on request", 1.0)] * 7
    for goal, topic in topics.items():
        for targets in [f"{goal}.1"] * 150 + [None] * 60:
            rows.append(
                (
                    targets,
                    f"7000{goal}",
                    "support for the " + " ".join(rng.choice(topic.split(), 4)),
                    1.0,
                )
            )
        rows += [(f"{goal}.1", None, "withheld on request", 1.0)] * 20
    grants = make_prepared_grants(
        spark, ["sdg_focus", "subsector", "project_description", AMOUNT], rows
    )
    clusters = themes.cluster_untagged_grants(
        assign_goals(grants, odd.goal_maps()), themes=3, words_shown=4
    ).collect()

    assert {row.suggested_goal: row.grant_count for row in clusters} == {
        3: 60,
        4: 60,
        6: 60,
        None: 7,
    }
    for row in clusters:
        if row.theme is not None:
            assert set(row.top_words.split(", ")) == set(
                topics[row.suggested_goal].split()
            )
            assert row.top_subsector == 70000 + row.suggested_goal


def test_clustering_finds_rare_word_theme_in_large_vocabulary(spark, odd):
    common_words = " ".join(f"w{i}" for i in range(20_500))
    rows = (
        [("3.1", common_words)] * 30
        + [("6.1", "well pump")] * 30
        + [(None, common_words)] * 6
        + [(None, "well pump")] * 5
    )
    grants = assign_goals(
        make_prepared_grants(spark, ["sdg_focus", "project_description"], rows),
        odd.goal_maps(),
    )
    clusters = themes.cluster_untagged_grants(grants, themes=4).collect()
    assert sorted((row.suggested_goal, row.grant_count) for row in clusters) == [
        (3, 6),
        (6, 5),
    ]
    assert "well, pump" in [row.top_words for row in clusters]
