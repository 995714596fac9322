"""Cross-validated boosted-tree default models on Spark ML.

Each fold model is a ``PipelineModel`` (optional category indexing, vector
assembly, boosted trees) fitted on the other folds.  Boosting runs in stored
blocks of rounds:

* **a fit** grows a few trees at once on the current residuals, each on its own
  sample of rows and features (a round is one tree);
* **a block** of rounds is stored with its trees, every customer's margin after
  it, and rank score and log loss per round.  A stopped run goes on after the
  last stored block of each fold;
* **early stopping** looks at the validation rank score after every block and
  ends the fit once it has stalled; predictions then use the first trees only,
  up to the best round;
* **a fold** is committed last, with its pipeline, feature order and best round.

Folds are fitted side by side: on small data a tree is mostly waiting time.
Spark's trees grow level by level and have no L2 leaf penalty, so predictions
are of the same kind as, not equal to, other boosting libraries'.
"""

from __future__ import annotations

import hashlib
import json
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.wrapper import JavaParams
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.operators import eval_log as E
from panelcraft.operators import metrics as M
from panelcraft.operators.round_scores import round_scores
from panelcraft.sources import sinks

KEY, TARGET, FOLD = "customer_ID", "target", "fold"
# Every task of a fit sends totals for all splits of all features, however few rows it
# has.  So a task gets as many rows as it can hold, or fewer while cores would be idle.
LEAST_ROWS, MOST_ROWS = 10_000, 100_000
LOG = "model_name string, fold int, iteration int, dataset string, metric string, value double"


@dataclass(frozen=True)
class BoostingSettings:
    """Settings of one boosted-tree model family."""

    max_iter: int
    step_size: float
    max_depth: int
    subsampling_rate: float
    feature_subset: str
    min_instances_per_node: int
    categorical: bool
    seed: int = 42
    max_bins: int = 32
    early_stopping_patience: int | None = None
    trees_per_fit: int = 10   # rounds whose trees see the same residuals
    block_rounds: int = 100   # rounds between two stored states


# A categorical-split model: learning rate 0.0075, leaves of at least 40 rows,
# 20% of features and half the rows per tree; depth 7 stands in for 100
# leaves.  The round budget is a run-time choice (``with_rounds``).
CATEGORICAL_GBT = BoostingSettings(
    max_iter=11_500, step_size=0.0075, max_depth=7, subsampling_rate=0.5,
    feature_subset="0.2", min_instances_per_node=40, categorical=True, trees_per_fit=25)
# A depth-limited all-numeric model: depth 8, learning rate 0.02, 88% of rows
# and 50% of features per tree, early stopping with patience 600.
NUMERIC_GBT = BoostingSettings(
    max_iter=4_000, step_size=0.02, max_depth=8, subsampling_rate=0.88,
    feature_subset="0.5", min_instances_per_node=32, categorical=False,
    early_stopping_patience=600)


def with_rounds(settings: BoostingSettings, rounds: int) -> BoostingSettings:
    return replace(settings, max_iter=rounds)


def _preparation(features: list[str], categorical: list[str], settings: BoostingSettings) -> Pipeline:
    """Index the categorical features, if any, and assemble the input vector."""
    stages = []
    inputs = list(features)
    if settings.categorical and categorical:
        indexed = [f"{c}__idx" for c in categorical]
        stages.append(StringIndexer(inputCols=categorical, outputCols=indexed,
                                    handleInvalid="keep", stringOrderType="alphabetAsc"))
        inputs = [f"{c}__idx" if c in categorical else c for c in features]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
    return Pipeline(stages=stages)


def _trees(model) -> list:
    """The fitted trees of an ensemble, as JVM objects."""
    return list(model._java_obj.trees())


@lru_cache(1)
def _model_classes(jvm) -> tuple:
    """Looked up once: finding a class by its dotted name searches every jar."""
    ml = jvm.org.apache.spark.ml
    return ml.classification.GBTClassificationModel, ml.regression.DecisionTreeRegressionModel, jvm.double


def boosted(spark: SparkSession, trees: list, step_size: float) -> GBTClassificationModel:
    """A boosted classifier made of regression trees that all weigh ``step_size``."""
    ensemble, tree, number = _model_classes(spark.sparkContext._jvm)
    array = JavaParams._new_java_array
    return GBTClassificationModel(ensemble(f"boosted_{uuid4().hex}", array(trees, tree),
                                           array([float(step_size)] * len(trees), number)))


def first_rounds(spark: SparkSession, gbt: GBTClassificationModel, rounds: int | None) -> GBTClassificationModel:
    """The model cut after ``rounds`` trees (all of them if None)."""
    if rounds is None or rounds >= len(gbt.treeWeights):
        return gbt
    return boosted(spark, _trees(gbt)[:rounds], gbt.treeWeights[0])


def gbt_of(model: PipelineModel) -> GBTClassificationModel:
    return model.stages[-1]


def featurize(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply every stage but the classifier: adds the ``features`` vector."""
    out = df
    for stage in model.stages[:-1]:
        out = stage.transform(out)
    return out


def _vector_rows(model: PipelineModel, df: DataFrame, keep: list[str],
                 vector: str = "features") -> DataFrame:
    """``keep`` columns of ``df`` and the model's assembled input vector."""
    return featurize(model, df).select(*keep, F.col("features").alias(vector))


def leaf_values(gbt: GBTClassificationModel) -> np.ndarray:
    """Weighted output of every leaf, by tree and leaf number (left to right)."""
    trees = re.split(r"\n\s*Tree \d+ \(weight [^)]*\):", gbt.toDebugString)[1:]
    leaves = [[float(v) for v in re.findall(r"Predict: (\S+)", tree)] for tree in trees]
    out = np.zeros((len(leaves), max(map(len, leaves))))
    for row, values, weight in zip(out, leaves, gbt.treeWeights, strict=True):
        row[: len(values)] = np.array(values) * weight
    return out


def add_margin(gbt: GBTClassificationModel, rows: DataFrame, vector: str, name: str) -> DataFrame:
    """Add the model's margin (half the log-odds of class 1) for the input vector."""
    scored = (gbt.copy().setFeaturesCol(vector).setRawPredictionCol("_raw").setPredictionCol("")
              .setProbabilityCol("").transform(rows))
    return scored.select(*rows.columns, vector_to_array("_raw")[1].alias(name))


def add_staged_margins(gbt: GBTClassificationModel, rows: DataFrame, vector: str, name: str) -> DataFrame:
    """Add the array of margins after each of the model's trees.

    One transform finds the leaf each tree sends a row to, and the leaves'
    outputs are looked up, so the plan is the same for any number of trees.
    """
    values = leaf_values(gbt)
    trees = np.arange(len(values))

    def margins(leaves: pd.Series) -> pd.Series:
        chosen = values[trees, np.stack(leaves.to_numpy()).astype(int)] if len(leaves) else np.zeros((0, 1))
        return pd.Series(list(chosen.cumsum(1)))

    found = (gbt.copy().setFeaturesCol(vector).setLeafCol("_leaf").setPredictionCol("")
             .setRawPredictionCol("").setProbabilityCol("").transform(rows))
    lookup = F.pandas_udf(margins, "array<double>")
    return found.select(*rows.columns, lookup(vector_to_array("_leaf")).alias(name))


def staged_margins(model: PipelineModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all of ``df``) and ``margins``, one per round."""
    keep = list(df.columns) if keep is None else list(keep)
    rows = _vector_rows(model, df, keep, "_vec")
    return add_staged_margins(gbt_of(model), rows, "_vec", "margins").drop("_vec")


def probability_from_margin(margin) -> F.Column:
    """Logistic-loss GBT probability of class 1: ``1 / (1 + exp(-2 m))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * margin))


def predict(model: PipelineModel, df: DataFrame, rounds: int | None = None,
            keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all of ``df``) and a ``prediction`` probability.

    With ``rounds`` below the model's tree count only the first ``rounds``
    trees are used (a model cut at its best round).
    """
    keep = list(df.columns) if keep is None else list(keep)
    if rounds is None or rounds >= len(gbt_of(model).treeWeights):
        scored = model.transform(df)
        return scored.select(*keep, vector_to_array("probability")[1].alias("prediction"))
    rows = _vector_rows(model, df, keep, "_vec")
    out = add_margin(first_rounds(df.sparkSession, gbt_of(model), rounds), rows, "_vec", "_margin")
    return out.select(*keep, probability_from_margin(F.col("_margin")).alias("prediction"))


# ---- model storage --------------------------------------------------------

def model_folder(base: str, model_name: str, fingerprint: str) -> str:
    return f"{base.rstrip('/')}/{model_name}/{fingerprint}"


def fingerprint(*parts) -> str:
    return hashlib.sha1(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()[:16]


def _fold_dir(folder: str, fold: int) -> str:
    return f"{folder}/fold={fold}"


def committed_fold(spark: SparkSession, folder: str, fold: int):
    """(PipelineModel, metadata) of a committed fold model, or None."""
    meta_text = sinks.read_text_file(spark, f"{_fold_dir(folder, fold)}/COMMITTED.json")
    if meta_text is None:
        return None
    meta = json.loads(meta_text)
    return PipelineModel.load(meta["model_path"]), meta


def commit_fold(spark: SparkSession, folder: str, fold: int, model: PipelineModel,
                meta: dict) -> dict:
    """Save the fold model to a fresh attempt folder, then commit its metadata."""
    attempt = 0
    while sinks.path_exists(spark, f"{_fold_dir(folder, fold)}/attempt-{attempt}"):
        attempt += 1
    path = f"{_fold_dir(folder, fold)}/attempt-{attempt}"
    model.save(path)
    meta = {**meta, "model_path": path}
    sinks.write_text_file(spark, f"{_fold_dir(folder, fold)}/COMMITTED.json",
                          json.dumps(meta, sort_keys=True))
    return meta


# ---- cross-validation -------------------------------------------------------

@dataclass
class CrossValidation:
    """Everything a cross-validated run produces."""

    model_name: str
    folder: str
    models: list[PipelineModel]
    meta: list[dict]
    oof: DataFrame          # customer_ID, target, fold, prediction
    log: DataFrame          # model_name, fold, iteration, dataset, metric, value
    fold_scores: DataFrame  # model_name, fold (null: the mean over folds), rank_score


def _stored_blocks(spark: SparkSession, fold_dir: str) -> list[dict]:
    """What each committed block of a fold's rounds holds, in order."""
    blocks = []
    while (text := sinks.read_text_file(spark, f"{fold_dir}/block-{len(blocks):05d}.json")) is not None:
        blocks.append(json.loads(text))
    return blocks


def _fit_block(rows: DataFrame, fold: int, settings: BoostingSettings, model_name: str, fold_dir: str,
               number: int, before: dict | None) -> dict:
    """Fit, score and store the next block of rounds; returns what was committed.

    ``rows`` has the key, target, fold and input vector of every customer.
    """
    spark = rows.sparkSession
    done = before["rounds"] if before else 0
    based = (rows.join(spark.read.parquet(before["margins"]), KEY) if before
             else rows.withColumn("base", F.lit(0.0)))
    forest = RandomForestRegressor(
        featuresCol="features", labelCol="residual", maxDepth=settings.max_depth, bootstrap=False,
        subsamplingRate=settings.subsampling_rate, featureSubsetStrategy=settings.feature_subset,
        minInstancesPerNode=settings.min_instances_per_node, maxBins=settings.max_bins)
    trees, size = [], min(settings.block_rounds, settings.max_iter - done)
    side = F.col(TARGET) * 2.0 - 1.0
    while len(trees) < size:
        train = based.where(F.col(FOLD) != fold)
        train = (add_margin(boosted(spark, trees, settings.step_size), train, "features", "more") if trees
                 else train.withColumn("more", F.lit(0.0)))
        # The negative gradient of the logistic loss 2 log(1 + exp(-2 y m)).
        residual = 4.0 * side / (1.0 + F.exp(2.0 * side * (F.col("base") + F.col("more"))))
        forest.setNumTrees(min(settings.trees_per_fit, size - len(trees))).setSeed(settings.seed + done + len(trees))
        trees += _trees(forest.fit(train.select("features", residual.alias("residual"))))

    folder = f"{fold_dir}/blocks/{uuid4().hex}"  # a stopped attempt is never read
    block = {"rounds": done + size, "model": f"{folder}/model", "margins": f"{folder}/margins", "log": f"{folder}/log"}
    model = boosted(spark, trees, settings.step_size)
    model.save(block["model"])
    staged = add_staged_margins(model, based, "features", "found").select(
        KEY, TARGET, F.when(F.col(FOLD) == fold, "valid").otherwise("train").alias("dataset"),
        F.transform("found", lambda m: m + F.col("base")).alias("margins")).persist(StorageLevel.MEMORY_AND_DISK)
    staged.select(KEY, F.element_at("margins", -1).alias("base")).write.parquet(block["margins"])
    scores = round_scores(staged, KEY).melt(["dataset", "iteration"], var_name="metric")
    staged.unpersist()
    log = [(model_name, fold, int(r.iteration) + done, r.dataset, r.metric, None if np.isnan(r.value) else float(r.value))
           for r in scores.itertuples()]
    spark.createDataFrame(log, LOG).coalesce(1).write.parquet(block["log"])
    sinks.write_text_file(spark, f"{fold_dir}/block-{number:05d}.json", json.dumps(block))
    return block


def _best_round(log: DataFrame, patience: int) -> tuple[int | None, bool]:
    """(trees up to the best validation score, whether it has stalled)."""
    stop = E.early_stopping(E.validation_series(log).where(F.col(E.VALUE).isNotNull()), patience).first()
    if stop is None:
        return None, False
    return stop["trees"], stop["stop_iteration"] - stop["best_iteration"] >= patience


def _fit_fold(rows: DataFrame, fold: int, preparation: PipelineModel, settings: BoostingSettings,
              model_name: str, folder: str, meta: dict) -> None:
    """Boost one fold from its last stored block to its end, and commit it."""
    spark, fold_dir = rows.sparkSession, _fold_dir(folder, fold)
    blocks, best, patience = _stored_blocks(spark, fold_dir), None, settings.early_stopping_patience
    while True:
        stalled = False
        if blocks and patience is not None:
            best, stalled = _best_round(spark.read.parquet(*[b["log"] for b in blocks]), patience)
        if stalled or (blocks and blocks[-1]["rounds"] >= settings.max_iter):
            break
        blocks.append(_fit_block(rows, fold, settings, model_name, fold_dir, len(blocks), blocks[-1] if blocks else None))
    trees = [tree for b in blocks for tree in _trees(GBTClassificationModel.load(b["model"]))]
    model = PipelineModel([*preparation.stages, boosted(spark, trees, settings.step_size)])
    commit_fold(spark, folder, fold, model, {**meta, "fold": fold, "best_rounds": best, "logs": [b["log"] for b in blocks]})


def fit_partitions(rows: int, cores: int, n_folds: int) -> int:
    """Into how many partitions the rows are dealt when all folds are fitted side by side."""
    return max(1, -(-rows // MOST_ROWS), min(-(-rows // LEAST_ROWS), -(-cores // n_folds)))


def cross_validate(matrix: DataFrame, folds: DataFrame, features: list[str],
                   categorical: list[str], settings: BoostingSettings,
                   model_name: str, folder: str, n_folds: int = 5) -> CrossValidation:
    """Fit one model per fold on the other folds and score the held-out fold.

    ``matrix`` is the imputed training matrix (key, target, features) and
    ``folds`` maps each key to its fold.  The joined input is written once
    as a table in the model folder (under the shared checkpoint folder), so
    a resumed run reads the stored table.  Input vectors are dealt by customer
    and kept, so the margins that join them after each block are all that moves.
    """
    spark = matrix.sparkSession
    stored = f"{folder}/input"
    if sinks.latest_version(spark, stored) is None:
        sinks.write_versioned(matrix.join(folds.select(KEY, FOLD), KEY), stored)
    data = sinks.read_latest(spark, stored)
    if settings.categorical and categorical:
        codes = data.agg(*[F.count_distinct(c).alias(c) for c in categorical]).first()
        # One bin per code, and one for codes that training rows don't have.
        settings = replace(settings, max_bins=max(settings.max_bins, max(codes) + 2))
    preparation = _preparation(features, categorical, settings).fit(data)
    rows = (preparation.transform(data).select(KEY, TARGET, FOLD, "features")
            .repartition(fit_partitions(data.count(), spark.sparkContext.defaultParallelism, n_folds), KEY)
            .sortWithinPartitions(KEY).persist(StorageLevel.MEMORY_AND_DISK))
    meta = {"model_name": model_name, "features": features, "categorical": categorical, "settings": asdict(settings)}
    missing = [k for k in range(n_folds) if not sinks.path_exists(spark, f"{_fold_dir(folder, k)}/COMMITTED.json")]
    fit = inheritable_thread_target(spark)(lambda k: _fit_fold(rows, k, preparation, settings, model_name, folder, meta))
    with ThreadPoolExecutor(n_folds) as pool:
        list(pool.map(fit, missing))
    found = load_folds(spark, folder, n_folds)
    oof = None
    for k, (model, fold_meta) in enumerate(found):
        gbt = first_rounds(spark, gbt_of(model), fold_meta["best_rounds"])
        scored = add_margin(gbt, rows.where(F.col(FOLD) == k), "features", "margin").select(
            KEY, F.col(TARGET).cast("tinyint").alias(TARGET), F.col(FOLD).cast("int").alias(FOLD),
            probability_from_margin(F.col("margin")).alias("prediction"))
        oof = scored if oof is None else oof.unionByName(scored)
    # Scoring the folds ranks these rows in a few jobs, and callers store
    # them too: materialize once instead of replaying every fold's trees.
    oof = oof.checkpoint(eager=True)
    rows.unpersist()
    log = spark.read.parquet(*[path for _, fold_meta in found for path in fold_meta["logs"]])
    per_fold = M.rank_metrics(M.lorenz_curve(oof, [FOLD]), [FOLD]).select(
        F.lit(model_name).alias("model_name"), FOLD, F.col("score").alias("rank_score"))
    mean = per_fold.groupBy("model_name").agg(F.avg("rank_score").alias("rank_score")).select(
        "model_name", F.lit(None).cast("int").alias(FOLD), "rank_score")
    return CrossValidation(model_name, folder, [model for model, _ in found], [m for _, m in found], oof, log,
                           per_fold.unionByName(mean))


def load_folds(spark: SparkSession, folder: str, n_folds: int = 5):
    out = []
    for k in range(n_folds):
        found = committed_fold(spark, folder, k)
        if found is None:
            raise FileNotFoundError(f"fold {k} of {folder} is not committed")
        out.append(found)
    return out


def fold_average(models_meta, rows: DataFrame) -> DataFrame:
    """Mean over fold models of each model's probability (cut at its best round).

    Every fold model adds one column to the same rows, so averaging needs no
    join and no shuffle.  Models of one run share their preparation, so the
    input vector is assembled once and the rows are narrowed to the key and
    the vector before the trees are applied.
    """
    spark, vectors = rows.sparkSession, {}
    out = rows
    for model, _ in models_meta:
        steps = tuple(stage.uid for stage in model.stages[:-1])
        if steps not in vectors:
            vectors[steps] = f"_v{len(vectors)}"
            held = [*rows.columns, *vectors.values()][:-1]
            out = featurize(model, out).select(*held, F.col("features").alias(vectors[steps]))
    out = out.select(KEY, *vectors.values())
    for i, (model, meta) in enumerate(models_meta):
        gbt = first_rounds(spark, gbt_of(model), meta.get("best_rounds"))
        out = add_margin(gbt, out, vectors[tuple(stage.uid for stage in model.stages[:-1])], f"_p{i}")
    mean = sum((probability_from_margin(F.col(f"_p{i}")) for i in range(len(models_meta))), F.lit(0.0)) \
        / F.lit(float(len(models_meta)))
    return out.select(KEY, mean.alias("prediction"))


def split_counts(spark: SparkSession, models_meta, model_name: str) -> DataFrame:
    """Per fold and input feature, how many split nodes of the fold's trees use it.

    Read from each saved model's tree data: one row per node, with the split
    feature index and a child index of -1 at leaves.
    """
    parts = []
    for model, meta in models_meta:
        path = f"{meta['model_path']}/stages/{len(model.stages) - 1}_{gbt_of(model).uid}/data"
        nodes = spark.read.parquet(path)
        splits = (nodes.where(F.col("nodeData.leftChild") != -1)
                  .groupBy(F.col("nodeData.split.featureIndex").alias("_index"))
                  .agg(F.count(F.lit(1)).alias("splits")))
        names = spark.createDataFrame(list(enumerate(meta["features"])), "_index int, feature string")
        parts.append(names.join(splits, "_index", "left").select(
            F.lit(model_name).alias("model_name"), F.lit(meta["fold"]).cast("int").alias("fold"),
            "feature", F.coalesce(F.col("splits"), F.lit(0)).cast("long").alias("splits")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
