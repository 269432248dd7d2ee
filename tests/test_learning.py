"""Tests for the machine learning jobs, including evaluation on held-out data."""

import random

import numpy as np
import pytest

from docfacts.operators import themes
from docfacts.queries import documents_sql, learning
from docfacts.schemas import RISK_CATEGORIES
from tests.support import bag, make_input_df, run_duckdb, tuples, load_unit_vectors


def mentions(spark, rows):
    columns = ("risk_description", "risk_category", "fiscal_year")
    return make_input_df(spark, "ai_risks", [dict(zip(columns, row)) for row in rows])


def test_page_classifier_on_held_out_files(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scored = learning.learn_page_classifier(spark, data_dir).toArrow()
    key_columns = ("file_url", "page_number")
    assert bag(scored, *key_columns) == bag(
        run_duckdb(documents_sql.DOCUMENT_PAGES, data_dir), *key_columns
    )
    assert all(
        0 <= s <= 1 and p == (s >= 0.5) for s, p in tuples(scored, "score", "predicted")
    )
    rows = tuples(scored, "held_out", "service_label", "predicted")
    y_true, y_pred = np.array(
        [row[1:] for row in rows if row[0] and row[1] is not None]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.85


def test_page_labels_and_default_score_without_training_data(spark, odd_dir):
    scored_df = learning.learn_page_classifier(spark, odd_dir)
    assert bag(
        scored_df, "file_url", "page_number", "held_out", "service_label", "score"
    ) == [
        ("a/x", 1, True, True, 0.5),
        ("a/x", 3, True, False, 0.5),
        ("b/x", 1, True, True, 0.5),
        ("b/x", 2, True, False, 0.5),
        ("c/", 1, True, False, 0.5),
    ]


def test_category_model_on_held_out_descriptions(spark, data_root):
    rows = learning.learn_risk_category(spark, f"{data_root}/sf0.01").collect()
    assert all(
        row.predicted_category in RISK_CATEGORIES and 0 <= row.confidence <= 1
        for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.known_category]
    assert (
        np.mean([row.predicted_category == row.known_category for row in eval_rows])
        >= 0.9
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    def predict_categories(held_out_label):
        rows = [("data theft", "Security", "2024"), ("new rules", "Regulatory", "2024")]
        rows += [("theft of data", held_out_label, "2025")] * 9
        mentions(spark, rows).write.parquet(
            f"{tmp_path}/{held_out_label}/ai_risks.parquet"
        )
        predictions_df = learning.learn_risk_category(
            spark, f"{tmp_path}/{held_out_label}"
        )
        return {
            (text, category): confidence
            for text, _, _, category, confidence in tuples(predictions_df)
        }

    baseline = predict_categories("Ethical")
    assert ("theft of data", "Security") in baseline
    assert baseline == pytest.approx(predict_categories("Liability"))


def test_passage_clusters(spark, data_root, odd_dir):
    for data_dir in (f"{data_root}/sf0.1", odd_dir):
        vectors = load_unit_vectors(data_dir, "kb_passages")
        ids, clusters, distances = map(
            np.array, zip(*tuples(learning.passage_clusters(spark, data_dir)))
        )
        assert sorted(ids) == sorted(vectors) and set(clusters) <= set(range(20))
        points = np.array([vectors[passage_id] for passage_id in ids])
        centroids = {
            cluster: points[clusters == cluster].mean(axis=0)
            for cluster in set(clusters)
        }
        assert np.allclose(
            distances,
            [np.linalg.norm(p - centroids[c]) for p, c in zip(points, clusters)],
        )
        min_distances = np.min(
            [
                np.linalg.norm(points - centroid, axis=1)
                for centroid in centroids.values()
            ],
            axis=0,
        )
        assert np.mean(distances <= min_distances + 1e-9) >= 0.95
        assert (distances**2).sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
        assert len({(p.tobytes(), c) for p, c in zip(points, clusters)}) == len(
            {p.tobytes() for p in points}
        )


def test_themes_group_by_risk_and_ignore_boilerplate(spark):
    rng = random.Random(0)
    category_by_risk = {
        "data theft": "Security",
        "leaked credentials": "Security",
        "withdrawn permits": "Regulatory",
        "compulsory audits": "Regulatory",
    }
    templates = [
        "Because we lean on machine learning in region {} we face significant risks of {} this year",
        "Our unit {} hands its claims over to large models, leaving it open to a threat of {}",
    ]
    rows = [
        (
            rng.choice(templates).format(i, risk),
            category_by_risk[risk],
            rng.choice(["2024", "2025"]),
        )
        for i, risk in enumerate(rng.choices(list(category_by_risk), k=400))
    ]
    mentions_df = mentions(
        spark, rows + [(None, None, "2025"), ("", "Security", "2025")]
    )
    assigned_df = themes.assign_themes(mentions_df, n_themes=4)
    risk_themes = {
        (next(r for r in category_by_risk if r in text), theme)
        for text, _, theme in tuples(assigned_df)
    }
    assert len(risk_themes) == 4 and all(
        word in theme for risk, theme in risk_themes for word in risk.split()
    )
    trend_df = (
        themes.theme_trend(mentions_df, assigned_df)
        .groupBy("fiscal_year")
        .sum("mentions", "share_of_year")
    )
    expected = [
        (y, sum(row[2] == y for row in rows), pytest.approx(1))
        for y in ("2024", "2025")
    ]
    assert bag(trend_df) == expected


def test_detects_rare_term_theme_and_counts_undated_mentions(spark):
    long_text = " ".join(f"term{n}" for n in range(700))
    rows = [(f"{long_text} case{n}", "Security", "2025") for n in range(60)]
    rows += [
        (f"{long_text.replace('term', 'word')} item{n}", "Regulatory", "2025")
        for n in range(60)
    ]
    mentions_df = mentions(
        spark, rows + [(f"sunspots flare{n}", "Operational", "FY25") for n in range(8)]
    )
    trend_df = themes.theme_trend(
        mentions_df, themes.assign_themes(mentions_df, n_themes=3)
    )
    assert ("sunspots", None, 8) in tuples(trend_df, "theme", "fiscal_year", "mentions")


def test_sample_themes_are_more_granular_than_categories(spark, data_root):
    rows = learning.risk_themes(spark, f"{data_root}/sf0.01").collect()
    assert len({row.theme_id for row in rows}) > 3 * len(RISK_CATEGORIES)
    assert {row.usual_category for row in rows} >= set(RISK_CATEGORIES)
