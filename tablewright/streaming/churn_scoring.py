"""Score a stream of accounts with a saved churn model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import all_not_null
from tablewright.models.ensembles import GradientBoosting
from tablewright.models.examples import as_pipeline
from tablewright.operators.evaluation import binarize
from tablewright.plans.churn.classifiers import account_examples, training_accounts
from tablewright.plans.churn.exploration import FEATURES, KEY, LAYOUT, TABLE
from tablewright.sources.files import VersionedFolder
from tablewright.sources.tables import read_table
from tablewright.streaming.landing import (
    MAX_BATCH_BYTES,
    Landing,
    run_available_now,
    get_state_dir,
)

ACCOUNT_SCHEMA = f"{KEY} bigint, origin string, {LAYOUT.schema}"


def load_or_fit_model(accounts: DataFrame, model_dir: str) -> PipelineModel:
    """Load the model saved in ``model_dir``, fitting and saving it first if none exists."""
    model_store = VersionedFolder(accounts.sparkSession, model_dir)
    version = model_store.latest()
    if version is None:
        examples = account_examples(
            training_accounts(accounts, FEATURES), KEY, FEATURES
        )
        gbt_model = GradientBoosting(rounds=50, depth=5).fit(examples)
        version = model_store.begin("model")
        as_pipeline(examples.design, gbt_model).save(version.path)
        model_store.publish(version)
    return PipelineModel.load(version.path)


def score_accounts(accounts: DataFrame, model: PipelineModel) -> DataFrame:
    """Score a batch or stream of accounts. Rows with a null feature get status ``incomplete`` and a null score."""
    is_complete = all_not_null(FEATURES)
    status = F.when(is_complete, "scored").otherwise("incomplete").alias("status")
    probability = F.when(is_complete, vector_to_array(F.col("probability"))[1]).alias(
        "probability"
    )
    return (
        model.transform(accounts)
        .select(KEY, status, probability)
        .withColumn("predicted", binarize("probability"))
    )


def update_scores(
    spark: SparkSession, landing: Landing, model: PipelineModel, state_dir: str
) -> DataFrame:
    """Append the scores of new test accounts to the scores table exactly once, and return the table."""
    scores = score_accounts(
        landing.stream(spark, ACCOUNT_SCHEMA).where("origin = 'test'"), model
    )
    path = f"{state_dir}/scores"
    writer = scores.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{state_dir}/progress"
    )
    run_available_now(spark, writer)
    return spark.read.schema(scores.schema).parquet(path)


def stream_churn_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Train and save gradient-boosted trees on the training accounts, then score the test accounts as a stream.

    Returns one row per test account. A rerun with the same ``out_dir`` reuses the model and skips scored accounts.
    Each run processes only new files, in micro-batches limited by ``batch_bytes``.
    """
    state_dir = get_state_dir(spark, "stream_churn_scoring", out_dir)
    model = load_or_fit_model(read_table(spark, data_dir, TABLE), f"{state_dir}/model")
    return update_scores(
        spark, Landing.of_table(data_dir, TABLE, batch_bytes), model, state_dir
    )
