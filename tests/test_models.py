import os
import random
import threading
from collections import Counter
from xml.etree import ElementTree

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from rotorwatch.domain import FEATURES
from rotorwatch.models import (
    drift,
    evaluation,
    forest,
    gateway,
    lifetime,
    modes,
    training,
)
from rotorwatch.models.forest import NODE_COLUMNS, Forest
from rotorwatch.plans import scoring, scoring_sql, sensors
from rotorwatch.plans import training as jobs
from rotorwatch.plans.inputs import materialize_examples
from rotorwatch.plans.shared_sql import (
    DISTINCT_ALERTS,
    FEATURE_COLUMNS,
    FEATURE_LIST,
    FINITE_FEATURES,
    PARSED_LINES,
    VALID_LINES,
    scored,
)
from rotorwatch.sources import folders
from rotorwatch.sources.tables import load, create_small_dataframe
from rotorwatch.sources.text_files import read_text_folder
from tests.support.tables import assert_matches_sql, assert_same_rows, connect

FEATURE_SCHEMA = ", ".join(f"{name} DOUBLE" for name in FEATURES)
COMPLETE_SAMPLES_SQL = f"""
    SELECT motor_id, millis, list(value::DOUBLE ORDER BY list_position({FEATURE_LIST}, metric)) AS x
    FROM ({FINITE_FEATURES}) GROUP BY ALL HAVING count(*) = 6"""


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def run_query(tables_dir, sql):
    result = connect(tables_dir).sql(sql)
    return pd.DataFrame(result.fetchall(), columns=result.columns)


def join_line_features(result_df, tables_dir):
    """Assert that the result has one row per valid training line, then join it to those lines' features."""
    lines_pdf = run_query(tables_dir, VALID_LINES)
    result_pdf = result_df.toPandas()
    assert sorted(result_pdf.line_id) == sorted(lines_pdf.line_id)
    joined_pdf = result_pdf.merge(
        lines_pdf.rename(columns={"label": "true_label"}), on="line_id"
    )
    assert (joined_pdf.label.astype(float) == joined_pdf.true_label).all()
    return joined_pdf


def test_non_inlined_forest_scoring_matches_sql(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(forest, "MAX_INLINE_NODES", 0)
    assert_matches_sql(
        scoring.score_payloads(spark, odd_tables),
        connect(odd_tables),
        scoring_sql.SCORE_PAYLOADS,
    )


@pytest.mark.parametrize(
    "nodes",
    [
        [(0, 1, 0, 1.0, 0), (0, 2, -1, 0.0, 0)],
        [(0, 2, -1, 0.0, 0)],
        [(0, 1, -1, 0.0, 0), (0, 1, -1, 0.0, 0)],
        [(0, 1, -1, 0.0, 3)],
    ],
)
def test_rejects_malformed_forest(nodes):
    with pytest.raises(ValueError, match="the forest"):
        Forest.from_nodes(pd.DataFrame(nodes, columns=NODE_COLUMNS))


def test_rejects_missing_or_oversized_forest(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(forest, "MAX_NODES", 10)
    for name in ("deployed", "unknown"):
        with pytest.raises(ValueError, match="between 1 and 10 nodes"):
            Forest.from_table(load(spark, odd_tables, "saved_forests"), name)


def test_saved_forest_votes_match_fitted_trees(spark, tiny_tables, tmp_path):
    examples_df = materialize_examples(spark, tiny_tables)
    model = training.fit_classifier(examples_df)
    assert (
        model.getNumTrees,
        model.getMaxDepth(),
        model.getMaxBins(),
        model.numClasses,
    ) == (10, 12, 32, 3)
    Forest.from_nodes(training.export_forest_nodes(spark, model)).save(
        spark, str(tmp_path)
    )
    scored_df = training.with_feature_vector(
        Forest.load(spark, str(tmp_path)).with_votes(examples_df)
    )
    for i, tree in enumerate(model.trees):
        scored_df = tree.transform(scored_df).select(
            *scored_df.columns, col("prediction").alias(f"tree_{i}")
        )
    for row in scored_df.collect():
        votes = Counter(row[f"tree_{i}"] for i in range(10))
        assert [row.votes_0, row.votes_1, row.votes_2] == [
            votes[state] for state in range(3)
        ]


def test_training_from_text_files_quarantines_invalid_lines_or_raises_when_strict(
    spark, tmp_path
):
    input_dir = tmp_path / "text"
    input_dir.mkdir()
    valid_lines = [f"{i % 2} a b " + " ".join([f"k:{i % 2}"] * 6) for i in range(20)]
    (input_dir / "day 1+2%.txt").write_text("\r\n".join([*valid_lines, "1 too short"]))
    assert {
        row.file_name for row in read_text_folder(spark, str(input_dir)).collect()
    } == {"day 1+2%.txt"}
    with pytest.raises(ValueError, match="too_few_tokens"):
        training.train_core(spark, str(input_dir), f"{tmp_path}/model", strict=True)
    assert not os.path.exists(f"{tmp_path}/model")

    training.train_core(
        spark, str(input_dir), f"{tmp_path}/model", f"{tmp_path}/rejects"
    )
    rejected_df = folders.read_parts(
        spark, f"{tmp_path}/rejects", "line STRING, status STRING"
    )
    assert rejected_df.collect() == [("1 too short", "too_few_tokens")]


def test_training_raises_without_valid_examples(spark, tables_of):
    with pytest.raises(ValueError, match="no valid examples"):
        jobs.train_core_model(spark, tables_of(training_lines=[(1, "a.txt", "")]))


def test_training_handles_single_label_with_constant_features(spark, tables_of):
    lines = [(line_id, "a.txt", "2 a b" + " k:1" * 6) for line_id in range(12)]
    tables_dir = tables_of(
        training_lines=lines, payload_archive=[(1, 0, "m", 0, None, [], None)]
    )
    assert jobs.core_vs_gateway_scoring(spark, tables_dir).collect() == [
        (1, "m", 2, 2, True, 1.0, 1.0)
    ]


def test_core_model_fits_training_data(spark, tables):
    result_pdf = join_line_features(jobs.train_core_model(spark, tables), tables)
    votes = result_pdf[["votes_0", "votes_1", "votes_2"]].to_numpy()
    assert (votes.sum(axis=1) == 10).all() and (
        votes.argmax(axis=1) == result_pdf.state
    ).all()
    assert (result_pdf.state == result_pdf.label).mean() >= 0.95


def test_gateway_model_restores_frequency_indexed_labels(spark, tables):
    result_pdf = join_line_features(jobs.train_gateway_model(spark, tables), tables)
    counts = Counter(result_pdf.label)
    labels_by_index = np.array(
        sorted(counts, key=lambda label: (-counts[label], label))
    )
    assert set(labels_by_index) == {"0.0", "1.0", "2.0"}
    assert (labels_by_index[result_pdf.label_index] == result_pdf.label).all()
    assert (
        labels_by_index[result_pdf.predicted_index] == result_pdf.predicted_label
    ).all()
    assert (result_pdf.predicted_label == result_pdf.label).mean() >= 0.92


def evaluate_pmml(document, inputs):
    """Yield the predicted label for each input, using only the PMML document."""
    root = ElementTree.fromstring(document)
    names = [
        field.get("name")
        for field in root.iterfind(
            "{*}DataDictionary/{*}DataField[@optype='continuous']"
        )
    ]
    assert names == ["rpm", "voltage", "current", "temp", "db", "vibration"]
    trees = root.findall(
        ".//{*}Segmentation[@multipleModelMethod='average']/{*}Segment/{*}TreeModel/{*}Node"
    )
    assert len(trees) == 10

    def evaluate_predicate(predicate, values):
        if predicate.tag.endswith("True"):
            return True
        assert predicate.get("operator") == "lessOrEqual"
        return values[names.index(predicate.get("field"))] <= float(
            predicate.get("value")
        )

    for values in inputs:
        scores = {
            value.get("value"): 0.0
            for value in root.iterfind("{*}DataDictionary/{*}DataField/{*}Value")
        }
        for node in trees:
            while children := node.findall("{*}Node"):
                node = next(
                    child for child in children if evaluate_predicate(child[0], values)
                )
            for distribution in node.iterfind("{*}ScoreDistribution"):
                scores[distribution.get("value")] += float(
                    distribution.get("probability")
                )
        yield max(scores, key=scores.get)


def test_pmml_predictions_match_reloaded_pipeline(spark, odd_tables, tmp_path):
    gateway.train_gateway(load(spark, odd_tables, "training_lines"), str(tmp_path))
    model = PipelineModel.load(folders.get_latest_version(spark, str(tmp_path)))
    rng = random.Random(6)
    columns = run_query(odd_tables, VALID_LINES)[list(FEATURES)].to_numpy().T.tolist()
    inputs = [
        [rng.choice([*column[:30], float("nan")]) for column in columns]
        for _ in range(500)
    ]
    predictions = gateway.apply_gateway(
        model, create_small_dataframe(spark, inputs, FEATURE_SCHEMA)
    ).collect()
    document = gateway.gateway_to_pmml(spark, model)
    assert [row.predicted_label for row in predictions] == list(
        evaluate_pmml(document, inputs)
    )


def test_published_pmml_record_predicts_training_labels(spark, tables):
    (record,) = jobs.publish_gateway_model(spark, tables).collect()
    lines_pdf = run_query(tables, VALID_LINES)
    assert (record.topic, record.record_key, record.trained_lines) == (
        "model",
        None,
        len(lines_pdf),
    )
    predictions = np.array(
        list(evaluate_pmml(record.document, lines_pdf[list(FEATURES)].to_numpy())),
        dtype=float,
    )
    assert (predictions == lines_pdf.label).mean() >= 0.92


def test_release_prints_pmml_without_publishing_by_default(
    spark, tiny_tables, tmp_path, capsys
):
    document = gateway.release_gateway(
        load(spark, tiny_tables, "training_lines"), f"{tmp_path}/outbox"
    )
    assert capsys.readouterr().out.strip() == document
    assert not os.path.exists(f"{tmp_path}/outbox")


def test_holdout_evaluation(spark, tables):
    result_pdf = join_line_features(jobs.evaluate_core_holdout(spark, tables), tables)
    test_pdf = result_pdf[result_pdf.side == "test"]
    assert abs(len(test_pdf) - 0.3 * len(result_pdf)) <= 2 * len(result_pdf) ** 0.5
    accuracy = (test_pdf.state == test_pdf.label).mean()
    assert accuracy >= 0.92
    assert np.allclose(result_pdf.test_success, accuracy) and np.allclose(
        result_pdf.test_error, 1 - accuracy
    )


def test_exported_node_counts_match_tree_traversal(spark, tables):
    nodes = {
        (row.tree_no, row.node_no): row
        for row in jobs.export_core_forest(spark, tables).collect()
    }
    lines_pdf = run_query(tables, VALID_LINES)
    visit_counts = Counter()
    num_correct = 0
    for label, *values in lines_pdf[["label", *FEATURES]].itertuples(index=False):
        votes = [0, 0, 0]
        for tree_no in range(10):
            node = nodes[tree_no, 1]
            while visit_counts.update([node[:2]]) or node.feature_no >= 0:
                node = nodes[
                    tree_no,
                    2 * node.node_no + (values[node.feature_no] > node.threshold),
                ]
            votes[node.state] += 1
        num_correct += votes.index(max(votes)) == label
    assert all(
        node.lines == visit_counts[node_key] and node.node_no < 8192
        for node_key, node in nodes.items()
    )
    assert all(node.threshold == 0 for node in nodes.values() if node.feature_no < 0)
    assert num_correct >= 0.95 * len(lines_pdf)


def test_cross_validation_fits_full_param_grid_and_saves_best_model(
    spark, tables, tmp_path, monkeypatch
):
    fit_calls = []
    original_fit = training.fit_classifier

    def spy_fit(examples, trees, max_depth, seed):
        fit_calls.append((max_depth, trees))
        return original_fit(examples, trees, max_depth, seed)

    monkeypatch.setattr(training, "fit_classifier", spy_fit)
    cv_pdf = jobs.tune_core_forest(spark, tables, home=str(tmp_path)).toPandas()
    fold_sizes = Counter(run_query(tables, VALID_LINES).line_id % 3)
    assert (
        len(cv_pdf) == 18 and (cv_pdf.test_lines == cv_pdf.fold.map(fold_sizes)).all()
    )
    assert (
        cv_pdf.success == cv_pdf.correct / cv_pdf.test_lines
    ).all() and cv_pdf.success.min() >= 0.9
    best_params = cv_pdf.groupby(["max_depth", "trees"]).correct.sum().idxmax()
    assert [
        tuple(params)
        for params in cv_pdf[cv_pdf.best][["max_depth", "trees"]].to_numpy()
    ] == [best_params] * 3
    assert (
        sorted(fit_calls[:-1]) == sorted(zip(cv_pdf.max_depth, cv_pdf.trees))
        and fit_calls[-1] == best_params
    )
    assert len(set(Forest.load(spark, f"{tmp_path}/model").tree_no)) == best_params[1]


def test_large_fits_run_sequentially_and_cache_node_ids(spark, monkeypatch):
    fit_calls = []
    original_fit = training.fit_classifier

    def spy_fit(*args):
        model = original_fit(*args)
        fit_calls.append((threading.get_ident(), model.getCacheNodeIds()))
        return model

    monkeypatch.setattr(training, "fit_classifier", spy_fit)
    monkeypatch.setattr(evaluation, "FITTED_ROWS_PER_CORE", 10)
    rows = [(line_id, line_id % 2, *[float(line_id % 2)] * 6) for line_id in range(90)]
    examples_df = create_small_dataframe(
        spark, rows, f"line_id BIGINT, label INT, {FEATURE_SCHEMA}"
    )
    cv_df, _ = evaluation.cross_validate(examples_df, [2], [3], 3)
    assert [row.correct for row in cv_df.collect()] == [30] * 3
    assert fit_calls == [(fit_calls[0][0], True)] * 3


def test_report_counts_holdout_lines_by_file_and_label(spark, tables, tmp_path):
    report_df = jobs.train_core_with_report(spark, tables, home=str(tmp_path))
    expected_sql = f"SELECT file_name, label, count(*) AS lines FROM ({PARSED_LINES}) WHERE status = 'ok' GROUP BY ALL"
    assert_matches_sql(
        report_df.select("file_name", "label", "lines"), connect(tables), expected_sql
    )
    pdf = report_df.toPandas()
    assert ((pdf.test_lines - 0.3 * pdf.lines).abs() <= 3 * pdf.lines**0.5).all()
    assert (
        abs(pdf.test_lines.sum() - 0.3 * pdf.lines.sum()) <= 2 * pdf.lines.sum() ** 0.5
    )
    assert (
        pdf.test_success == pdf.correct.sum() / pdf.test_lines.sum()
    ).all() and pdf.test_success.min() >= 0.92
    assert (pdf.test_error == 1 - pdf.test_success).all()
    assert len(set(Forest.load(spark, f"{tmp_path}/model").tree_no)) == 10
    assert spark.read.parquet(f"{tmp_path}/model/report-1").count() == len(pdf)
    num_rejected = (
        folders.read_parts(spark, f"{tmp_path}/rejects", "status STRING")
        .where("status != 'ok'")
        .count()
    )
    assert (
        num_rejected + pdf.lines.sum() == load(spark, tables, "training_lines").count()
    )


def test_holdout_splits_duplicate_rows_independently_regardless_of_partitioning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(evaluation, "COPIES_PER_RUN", 70)
    rows = [("file", i % 2, *[float(i % 2)] * 6) for i in range(2000)]
    examples_df = create_small_dataframe(
        spark, rows, f"file_name STRING, label INT, {FEATURE_SCHEMA}"
    )
    reports = [
        evaluation.train_with_report(df, str(tmp_path))
        for df in (examples_df, examples_df.repartition(5))
    ]
    assert_same_rows(*(report_df.collect() for report_df in reports))
    assert all(
        row.lines == 1000 and 250 < row.test_lines == row.correct < 350
        for row in reports[0].collect()
    )


def test_retrained_model_is_evaluated_on_holdout_set(spark, tables):
    result_df = jobs.retrain_and_promote(spark, tables)
    holdout_sql = f"SELECT * FROM ({VALID_LINES}) WHERE (line_id % 10 + 10) % 10 >= 7"
    expected_sql = (
        f"SELECT line_id, label, state AS deployed_state FROM ({scored(holdout_sql)})"
    )
    assert_matches_sql(
        result_df.drop("new_state", "promoted"), connect(tables), expected_sql
    )
    pdf = result_df.toPandas()
    new_accuracy, deployed_accuracy = (
        (pdf[name] == pdf.label).mean() for name in ("new_state", "deployed_state")
    )
    assert (
        new_accuracy >= 0.92
        and (pdf.promoted == (new_accuracy > deployed_accuracy)).all()
    )


def test_promotes_only_better_model_and_retains_previous_version(
    spark, odd_tables, tmp_path
):
    model_dir = f"{tmp_path}/model"
    log_dir = f"{tmp_path}/log"
    Forest.from_nodes(pd.DataFrame([(0, 1, -1, 0.0, 0)], columns=NODE_COLUMNS)).save(
        spark, model_dir
    )
    examples_df = materialize_examples(spark, odd_tables)
    for should_promote in (True, False):
        evaluation_df = evaluation.promote_if_better(
            examples_df, col("line_id") < 0, model_dir, log_dir
        )
        assert evaluation_df.first().promoted == should_promote
        assert len(folders.list_versions(spark, model_dir)) == 2
    assert len(Forest.load(spark, model_dir).node_no) > 10
    assert (
        folders.read_parts(spark, log_dir, evaluation.PROMOTION_SCHEMA)
        .where("new_success > 0.9")
        .count()
        == 2
    )


def test_core_and_gateway_predictions_mostly_agree(spark, tables):
    pdf = jobs.core_vs_gateway_scoring(spark, tables).toPandas()
    assert sorted(pdf.payload_id) == sorted(
        run_query(tables, "SELECT payload_id FROM payload_archive").payload_id
    )
    assert pdf[["core_state", "gateway_state"]].isin([0, 1, 2]).all(axis=None)
    assert (
        pdf.agree == (pdf.core_state == pdf.gateway_state)
    ).all() and pdf.agree.mean() >= 0.88
    assert pdf.core_success.min() >= 0.95 and pdf.gateway_success.min() >= 0.92


def test_only_predictive_feature_has_highest_importance(spark, tables_of):
    rng, lines = random.Random(7), [(-1, "f", "junk")]
    for line_id in range(600):
        values = [rng.random() for _ in FEATURES]
        lines.append(
            (
                line_id,
                "f",
                f"{int(3 * values[4])} a b "
                + " ".join(f"k:{value}" for value in values),
            )
        )
    rows = (
        jobs.core_feature_importance(spark, tables_of(training_lines=lines))
        .orderBy("place")
        .collect()
    )
    assert [row.place for row in rows] == [1, 2, 3, 4, 5, 6] and sum(
        row.importance for row in rows
    ) == pytest.approx(1)
    assert rows[0].feature == "noise" and rows[0].success_loss > 0.5 > 5 * max(
        row.success_loss for row in rows[1:]
    )


def test_samples_are_labeled_with_time_to_next_alert(spark, tables):
    predictions_df = jobs.learn_time_to_failure(spark, tables)
    expected_sql = f"""
        SELECT s.motor_id, millis, alert_ms - millis AS observed_ttf_ms
        FROM (SELECT DISTINCT motor_id, millis FROM telemetry) s
        ASOF LEFT JOIN ({DISTINCT_ALERTS}) a ON a.motor_id = s.motor_id AND millis <= alert_ms"""
    assert_matches_sql(
        predictions_df.select("motor_id", "millis", "observed_ttf_ms"),
        connect(tables),
        expected_sql,
    )
    assert predictions_df.where(
        "predicted_ttf_ms IS NULL OR predicted_ttf_ms < 0"
    ).isEmpty()


def test_scoring_can_use_trained_time_to_rotor_lock_model(
    spark, sample_tables, tmp_path
):
    metrics = jobs.learn_time_to_rotor_lock(
        spark, sample_tables, home=str(tmp_path)
    ).first()
    assert metrics.test_error < metrics.baseline_error
    for job in (scoring.score_payloads, scoring.motors_due_for_service):
        fixed_df = job(spark, sample_tables)
        estimated_df = job(spark, sample_tables, f"{tmp_path}/lifetime_model")
        assert (
            estimated_df.dtypes == fixed_df.dtypes
            and estimated_df.where("ttf_ms >= 0").count() == fixed_df.count()
        )
        assert estimated_df.select("ttf_ms").distinct().count() > 3


def test_lifetime_model_generalizes_wear_signal_to_unseen_motors(spark, tmp_path):
    rng, samples, alerts = random.Random(9), [], []
    for motor in range(40):
        alerts.append((f"m{motor}", 10**9))
        for _ in range(50):
            log_ttf = rng.uniform(3, 9)
            samples.append(
                (
                    f"m{motor}",
                    10**9 - int(10**log_ttf),
                    *(rng.random() for _ in range(5)),
                    10 - log_ttf,
                )
            )
    samples = create_small_dataframe(
        spark, samples, f"motor_id STRING, millis BIGINT, {FEATURE_SCHEMA}"
    )
    alerts = create_small_dataframe(spark, alerts, "motor_id STRING, alert_ms BIGINT")
    metrics = lifetime.train_and_predict(samples, alerts, f"{tmp_path}/model").first()
    assert metrics.test_error < metrics.baseline_error / 2
    without_alerts_df = lifetime.train_and_predict(
        samples, alerts.limit(0), f"{tmp_path}/none"
    )
    assert without_alerts_df.where("predicted_ttf_ms IS NULL").count() == 2000


def test_mahalanobis_distance_from_healthy_baseline_matches_numpy(spark, tables):
    baseline = run_query(
        tables, f"SELECT {FEATURE_COLUMNS} FROM ({VALID_LINES}) WHERE label = 0"
    ).to_numpy()
    samples_pdf = run_query(tables, COMPLETE_SAMPLES_SQL)
    deviations = np.array(samples_pdf.x.tolist()) - baseline.mean(axis=0)
    distances = np.sqrt(
        (deviations * np.linalg.solve(np.cov(baseline.T), deviations.T).T).sum(axis=1)
    )
    worst_features = [
        FEATURES[i] for i in np.abs(deviations / baseline.std(axis=0)).argmax(axis=1)
    ]
    expected = zip(
        samples_pdf.motor_id,
        samples_pdf.millis.tolist(),
        distances.tolist(),
        worst_features,
    )
    assert_same_rows(jobs.distance_from_healthy(spark, tables).collect(), expected)


@pytest.mark.parametrize(
    ("lines", "last_feature"),
    [
        (6, lambda values: values[5]),
        (50, lambda values: 0.1),
        (50, lambda values: 3 * values[0] - values[1]),
    ],
    ids=["too few", "constant", "dependent"],
)
def test_mahalanobis_distance_is_null_for_singular_covariance(
    spark, lines, last_feature
):
    rng = random.Random(1)
    rows = [[rng.random() for _ in FEATURES] for _ in range(lines)]
    df = create_small_dataframe(
        spark,
        [(0, *row[:5], last_feature(row)) for row in rows],
        f"label INT, {FEATURE_SCHEMA}",
    )
    distances_df = drift.with_mahalanobis_distance(df, df)
    assert distances_df.select("distance", "worst_feature").distinct().collect() == [
        (None, None)
    ]


def test_operating_modes_clustering_quality(spark, tables):
    samples_pdf = run_query(tables, COMPLETE_SAMPLES_SQL)
    modes_pdf = (
        sensors.operating_modes(spark, tables)
        .toPandas()
        .merge(samples_pdf, how="outer", validate="one_to_one")
    )
    values = np.array(modes_pdf.x.tolist())
    standardized = (values - values.mean(axis=0)) / values.std(axis=0)
    cluster_sizes = np.bincount(modes_pdf.mode_no)
    assert (
        len(cluster_sizes) == 5
        and cluster_sizes[-1] > 0
        and (np.diff(cluster_sizes) <= 0).all()
    )
    centroids = np.array(
        [standardized[modes_pdf.mode_no == mode].mean(axis=0) for mode in range(5)]
    )
    distances = np.linalg.norm(standardized[:, None] - centroids, axis=2)
    assert np.allclose(
        modes_pdf.distance, distances[np.arange(len(modes_pdf)), modes_pdf.mode_no]
    )
    assert (distances.argmin(axis=1) == modes_pdf.mode_no).mean() >= 0.97
    assert (modes_pdf.distance**2).sum() <= 0.7 * (standardized**2).sum()


@pytest.mark.parametrize("different", [0, 1, 3, 5])
def test_rare_samples_among_duplicates_form_separate_clusters(spark, different):
    speeds = [0.0, 1e9, 1e3, 1e-3, 1e-6][:different] + [0.0] * 3000 * (different > 0)
    samples_df = create_small_dataframe(
        spark, [(speed, 1.0, 1.0, 1.0, 1.0, 1.0) for speed in speeds], FEATURE_SCHEMA
    )
    model = modes.fit_modes(samples_df, 5)
    assignments_df = model.assign(samples_df).select("mode_no", "distance").distinct()
    assert_same_rows(
        assignments_df.collect(), [(mode, 0.0) for mode in range(different)]
    )
    assert {row.speed for row in model.centre_table(spark).collect()} == set(speeds)
