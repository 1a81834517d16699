"""Training and publishing of the lightweight classifier that runs on edge gateways."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, RFormula, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from rotorwatch.domain import FEATURES
from rotorwatch.models.pmml import forest_to_pmml
from rotorwatch.models.training import (
    BINS,
    SEED,
    TREES,
    export_forest_nodes,
    prepare_examples,
    require_examples,
)
from rotorwatch.sources import folders, kafka

GATEWAY_DEPTH = 5

# Gateway-side names of the six features.
GATEWAY_FEATURES = ("rpm", "voltage", "current", "temp", "db", "vibration")

RECORD_SCHEMA = "topic STRING, record_key STRING, document STRING, trained_lines BIGINT"


def _with_double_label(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("label", col("label").cast("double"))
        if "label" in df.columns
        else df
    )


def fit_gateway_pipeline(examples: DataFrame, seed: int = SEED) -> PipelineModel:
    """Fit a pipeline that predicts the original label from the six features.

    Labels are indexed internally by descending frequency.
    """
    require_examples(examples)
    training = _with_double_label(examples.select("label", *FEATURES))
    # Keeping an index for unseen labels also gives the forest the two classes it needs if only one occurs.
    indexer = StringIndexer(
        inputCol="label",
        outputCol="label_index",
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    ).fit(training)
    forest = RandomForestClassifier(
        labelCol="label_index",
        predictionCol="predicted_index",
        numTrees=TREES,
        maxDepth=GATEWAY_DEPTH,
        maxBins=BINS,
        impurity="gini",
        seed=seed,
    )
    label_converter = IndexToString(
        inputCol="predicted_index", outputCol="predicted_label", labels=indexer.labels
    )
    # RFormula must run before the indexer, or it would treat the label index as a feature.
    formula = RFormula(formula="label ~ .", handleInvalid="keep")
    return Pipeline(stages=[formula, indexer, forest, label_converter]).fit(training)


def apply_gateway(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_index``, ``predicted_label`` and ``gateway_state``, the predicted label as an integer.

    Labelled rows also get their ``label_index``.
    """
    scored = model.transform(_with_double_label(df)).drop(
        "features", "rawPrediction", "probability"
    )
    return scored.withColumn(
        "gateway_state", col("predicted_label").cast("double").cast("int")
    )


def gateway_to_pmml(spark: SparkSession, model: PipelineModel) -> str:
    """Export the model as PMML, using the gateway-side feature names."""
    _, indexer, forest, _ = model.stages
    return forest_to_pmml(
        export_forest_nodes(spark, forest), GATEWAY_FEATURES, indexer.labels
    )


def train_gateway(
    lines: DataFrame,
    model_folder: str,
    rejects_folder: str | None = None,
    strict: bool = False,
) -> PipelineModel:
    """Train the gateway classifier on labelled lines and save it as the next version in a folder."""
    model = fit_gateway_pipeline(prepare_examples(lines, rejects_folder, strict))
    folders.publish_version(lines.sparkSession, model_folder, model.save)
    return model


def release_gateway(
    lines: DataFrame,
    outbox_folder: str | None = None,
    rejects_folder: str | None = None,
    strict: bool = False,
    show: bool = True,
    publish: bool = False,
    brokers: str | None = None,
) -> str:
    """Train the gateway classifier and return it as PMML.

    ``show`` prints the document. ``publish`` writes it to the outbox as a single record with a null key, and
    forwards it to Kafka if ``brokers`` is set.
    """
    spark = lines.sparkSession
    examples = prepare_examples(lines, rejects_folder, strict)
    pmml = gateway_to_pmml(spark, fit_gateway_pipeline(examples))
    if show:
        print(pmml)
    if publish:
        record = examples.agg(count("*").alias("trained_lines")).select(
            lit(kafka.MODEL_TOPIC).alias("topic"),
            lit(None).cast("string").alias("record_key"),
            lit(pmml).alias("document"),
            "trained_lines",
        )
        record_path = folders.write_part(
            record, outbox_folder or folders.new_work_path(spark, "model-outbox")
        )
        if brokers:
            kafka.write_model_record(spark.read.parquet(record_path), brokers)
    return pmml
