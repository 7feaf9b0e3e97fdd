"""Choosing a classifier's parameters on people it has not seen, and replacing a model only by a better one."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitlab.functions.scalars import finite_axes
from gaitlab.operators import learning as L
from gaitlab.operators.readings import number_rows
from gaitlab.plans import training as TR
from gaitlab.schema import ACC, GYR
from gaitlab.session import scratch_path
from gaitlab.sources.feed import decode_lines, in_milliseconds
from gaitlab.sources.tables import GROUP_FEED_TABLE, VOCAB_TABLE, read_sensor_tables, read_table

DEPTHS = (3, 5, 10)


def _finite(readings: Sequence[DataFrame]) -> list[DataFrame]:
    return [side.where(finite_axes()) for side in readings]


def _correct():
    return F.count(F.when(F.col("predicted_label") == F.col("string_label"), 1)).alias("correct")


# ---------------------------------------------------------------- parameters


def user_folds(examples: DataFrame, folds: int = 3) -> DataFrame:
    """One row per user with their fold, 0 to folds - 1, and the number of folds.

    Users are dealt out by their number of examples, so folds are about equally large and
    the same in every run. With fewer users than folds each has its own; a single user is an error.
    """
    users = examples.groupBy("user_id").agg((-F.count(F.lit(1))).alias("_less"))
    ranked = number_rows(users, ["_less", "user_id"], "_rank").checkpoint()
    count = min(folds, ranked.count())
    if count < 2:
        raise ValueError("cross-validation by user takes at least two users with examples")
    return ranked.select("user_id", F.pmod(F.col("_rank") - 1, F.lit(count)).cast("int").alias("fold"), F.lit(count).alias("folds"))


def tune_on_users(spark: SparkSession, acc: DataFrame, gyr: DataFrame, labels: list[str], model_path: str,
                  classifier: Estimator, candidates: Sequence[dict], folds: int = 3) -> DataFrame:
    """Choose a classifier's parameters by cross-validation with whole users as folds.

    ``candidates`` are settings of the classifier by parameter name, all with the same
    names. The one with the highest mean accuracy over the folds is fitted on all examples
    and saved at ``model_path``. Returns, per candidate and user, the fold, examples,
    correct predictions of the model that did not see the user, and whether it was chosen.
    """
    _, examples = TR.prepare_examples(spark, *_finite((acc, gyr)), "full")
    dealt = user_folds(examples, folds)
    count = dealt.first()["folds"]
    rows = L.label_indexer(labels).transform(examples.join(dealt.drop("folds"), "user_id")).checkpoint()
    own = L.classifier(classifier, len(L.feature_layout("full")), len(labels))
    grid = [{own.getParam(name): value for name, value in one.items()} for one in candidates]
    scaler = MinMaxScaler(inputCol="base_features", outputCol="scaled_features")
    search = CrossValidator(
        estimator=Pipeline(stages=[scaler, own]), estimatorParamMaps=grid, numFolds=count, foldCol="fold", collectSubModels=True,
        evaluator=MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy"))
    found = search.fit(rows)
    chosen = max(range(len(grid)), key=found.avgMetrics.__getitem__)
    decoder = L.label_decoder(labels)
    L.save_model(spark, L.TrainedModel(PipelineModel(stages=[*found.bestModel.stages, decoder]), labels, "full"), model_path)

    def judged(fold: int, at: int) -> DataFrame:
        scored = decoder.transform(found.subModels[fold][at].transform(rows.where(F.col("fold") == fold)))
        settings = [F.lit(value).alias(name) for name, value in candidates[at].items()]
        return scored.groupBy("user_id", "fold").agg(F.count(F.lit(1)).alias("examples"), _correct()).select(
            *settings, "user_id", "fold", "examples", "correct", F.lit(at == chosen).alias("chosen"))

    return reduce(DataFrame.union, [judged(fold, at) for at in range(len(grid)) for fold in range(count)])


def tune_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best depth of a decision tree, judged on users that it was not trained on."""
    labels = L.vocabulary_from_table(read_table(spark, data_dir, VOCAB_TABLE))
    return tune_on_users(spark, *read_sensor_tables(spark, data_dir), labels, scratch_path(spark, "model-tuned"),
                         DecisionTreeClassifier(seed=L.SEED), [{"maxDepth": depth} for depth in DEPTHS]).withColumnRenamed("maxDepth", "max_depth")


# ---------------------------------------------------------------- replacing a model


def current_version(spark: SparkSession, root: str) -> int:
    """Number of the newest whole model below ``root``; 0 if there is none.

    A model is whole once its layout record, which is saved last, is. So a run that fails
    while saving leaves the model before it in use.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/version=*_layout/_SUCCESS")
    done = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    names = [one.getPath().getParent().getName() for one in done or []]
    return max((int(name.removeprefix("version=").removesuffix("_layout")) for name in names), default=0)


def load_current(spark: SparkSession, root: str, **expected) -> L.TrainedModel:
    """The newest whole model below ``root``, checked as :func:`learning.load_model` does."""
    return L.load_model(spark, f"{root}/version={current_version(spark, root)}", **expected)


def save_current(spark: SparkSession, model: L.TrainedModel, root: str) -> None:
    """Save a model as the newest below ``root``; earlier ones stay as they are."""
    L.save_model(spark, model, f"{root}/version={current_version(spark, root) + 1}")


def retrain(spark: SparkSession, known: DataFrame, new: DataFrame, labels: list[str], root: str,
            classifier: str | Estimator = "dt", seed: int = L.SEED) -> DataFrame:
    """Train on known and new examples, and keep that model only if it does better on new ones.

    The current model is fitted on the known examples, the candidate also on a random 70 % of
    the new ones, and both are judged on the rest. The kept one is saved below ``root``.
    Returns a row for each: train_examples, test_examples, correct and kept.
    """
    columns = ["string_label", "base_features"]
    known = known.select(columns).checkpoint()
    train, test = (side.checkpoint() for side in L.random_split(new.select(columns).checkpoint(), seed))
    rows, models = [], {}
    for name, examples in (("current", known), ("candidate", known.union(train).checkpoint())):
        models[name] = L.fit_model(examples, L.fit_scaler(examples), labels, classifier, "full", seed)
        tested, correct = models[name].transform(test).agg(F.count(F.lit(1)), _correct()).first()
        rows.append((name, examples.count(), tested, correct))
    kept = "candidate" if rows[1][3] > rows[0][3] else "current"
    save_current(spark, models[kept], root)
    return spark.createDataFrame([(*row, row[0] == kept) for row in rows],
                                 "model string, train_examples long, test_examples long, correct long, kept boolean")


def retrain_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the recordings and the labelled lines of a new group, if that helps with the group."""
    labels = L.vocabulary_from_table(read_table(spark, data_dir, VOCAB_TABLE))
    lines = decode_lines(read_table(spark, data_dir, GROUP_FEED_TABLE), keep=()).where(in_milliseconds())
    feed = [lines.where(F.col("sensor") == sensor) for sensor in (ACC, GYR)]
    known, new = (TR.prepare_examples(spark, *_finite(sides), "full")[1] for sides in (read_sensor_tables(spark, data_dir), feed))
    return retrain(spark, known, new, labels, scratch_path(spark, "models"))
