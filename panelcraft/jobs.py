"""Job entry points: each takes a session and the folder holding the tables.

The folder holds one Parquet table per input: ``train_statements``,
``test_statements``, ``train_labels``, ``sample_submission``,
``prediction_files`` and ``eval_history``.  Labels and template may be CSV
instead (``train_labels.csv``), and prediction files one CSV each in a folder
``prediction_files``.  Jobs that store tables, models or
stream checkpoints keep them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.operators import blend_search as BS
from panelcraft.operators import calibration as CAL
from panelcraft.operators import eval_log as E
from panelcraft.operators import labels as L
from panelcraft.operators import metrics as M
from panelcraft.operators import predictions as P
from panelcraft.operators import sampling as SM
from panelcraft.operators import statements as ST
from panelcraft.plans import customer_features as CF
from panelcraft.plans import features as FE
from panelcraft.plans import redundancy as RD
from panelcraft.plans import training as TR
from panelcraft.session import work_dir
from panelcraft.sources import readers as R
from panelcraft.sources import sinks
from panelcraft.streaming import incremental as INC
from panelcraft.streaming import ingest as ING
from panelcraft.streaming import summary as SUM


def table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def delivered(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of a Parquet table, or of the CSV of that name where only this exists."""
    parquet, csv = table(data_dir, name), f"{data_dir.rstrip('/')}/{name}.csv"
    return csv if not sinks.path_exists(spark, parquet) and sinks.path_exists(spark, csv) else parquet


def train_statements(spark: SparkSession, data_dir: str):
    return R.read_statements(spark, table(data_dir, "train_statements"))


def test_statements(spark: SparkSession, data_dir: str):
    return R.read_statements(spark, table(data_dir, "test_statements"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.clean_labels(R.read_labels(spark, delivered(spark, data_dir, "train_labels")))


def _train(query):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        stmts, spec = train_statements(spark, data_dir)
        return query(stmts, spec)
    job.__name__ = query.__name__
    job.__doc__ = query.__doc__
    return job


numeric_stats = _train(CF.numeric_stats)
family_sums = _train(CF.family_sums)
first_last_values = _train(CF.first_last_values)
last_vs_first = _train(CF.last_vs_first)
lag_differences = _train(CF.lag_differences)
middle_statements = _train(CF.middle_statements)
extreme_vs_latest = _train(CF.extreme_vs_latest)
latest_vs_mean = _train(CF.latest_vs_mean)
min_max_spread = _train(CF.min_max_spread)
latest_statements = _train(CF.latest_statements)
categorical_stats = _train(CF.categorical_stats)
categorical_means = _train(CF.categorical_means)
statement_counts = _train(CF.statement_counts)
sunday_counts = _train(CF.sunday_counts)
week_spread = _train(CF.week_spread)
family_gaps = _train(CF.family_gaps)
after_pay_features = _train(CF.after_pay_features)
payment_balance_ratio = _train(CF.payment_balance_ratio)


def latest_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest P_2, B_9 and D_39 against their history, with the default label."""
    stmts, spec = train_statements(spark, data_dir)
    return CF.latest_vs_history(stmts, spec, labels(spark, data_dir))


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 default label per customer."""
    return labels(spark, data_dir)


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with statements but no label, or a label but no statements."""
    stmts, spec = train_statements(spark, data_dir)
    return L.label_coverage(stmts.select(spec.key), labels(spark, data_dir))


# ---- statement-level checks and views -------------------------------------

statement_positions = _train(ST.positions_of)
quantize_statements = _train(ST.quantize_statements)
statement_calendar = _train(ST.statement_calendar)
late_statements = _train(ST.late_statements)
customer_codes = _train(ST.customer_codes)


def validate_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements failing validation; failing raw rows go to a quarantine table."""
    stmts, spec = train_statements(spark, data_dir)
    folder = work_dir(spark, "quarantine")
    repeated = spark.read.parquet(sinks.write_versioned(ST.repeated_ids(stmts, spec), f"{folder}/repeated_ids"))
    failing = sinks.write_versioned(ST.failing_rows(stmts, spec, repeated), f"{folder}/train_statements")
    return ST.validation_report(spark.read.parquet(failing), spec)


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statement column with its role in feature building."""
    stmts, spec = train_statements(spark, data_dir)
    return ST.feature_roles(spark, stmts.schema, spec)


# ---- prediction files ------------------------------------------------------

def prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    single = sinks.csv_tables(spark, f"{data_dir.rstrip('/')}/prediction_files")
    if single and not sinks.path_exists(spark, table(data_dir, "prediction_files")):
        return R.read_prediction_csvs(spark, single)
    return R.read_prediction_files(spark, delivered(spark, data_dir, "prediction_files"))


def submission_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.read_submission_template(spark, delivered(spark, data_dir, "sample_submission"))


def load_csv_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels, template and prediction files as (source, customer_ID, value), repeats once."""
    value = lambda df, source, col: df.select(
        source.alias("source"), "customer_ID", F.col(col).cast("double").alias("value"))
    given = R.read_labels(spark, delivered(spark, data_dir, "train_labels"))
    return (value(given, F.lit("train_labels"), "target")
            .unionByName(value(submission_template(spark, data_dir), F.lit("sample_submission"), "prediction"))
            .unionByName(value(prediction_files(spark, data_dir), F.col(P.FILE), "prediction"))
            .dropDuplicates(["source", "customer_ID"]))


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prediction file: repeats, missing and unexpected customers, bad values."""
    stmts, spec = train_statements(spark, data_dir)
    return P.prediction_coverage(prediction_files(spark, data_dir), stmts.select(spec.key),
                                 submission_template(spark, data_dir))


def aligned_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four test prediction files side by side, matched by customer."""
    return P.aligned_predictions(submission_template(spark, data_dir),
                                 prediction_files(spark, data_dir))


def blend_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-weight blend of the four test prediction files, written as CSV."""
    out = P.blend(aligned_predictions(spark, data_dir))
    sinks.write_csv(out, work_dir(spark, "submission"))
    return out


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank score of every whole-percent blend of the two out-of-fold files."""
    pairs = BS.paired_predictions(prediction_files(spark, data_dir), labels(spark, data_dir))
    stored = sinks.write_versioned(pairs, work_dir(spark, "blend_search"))
    return BS.blend_scores(spark.read.schema(pairs.schema).parquet(stored))


def _oof_scored(spark, data_dir):
    return P.out_of_fold_scored(prediction_files(spark, data_dir), labels(spark, data_dir))


def lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked out-of-fold predictions with running weight and positive shares."""
    curve = M.lorenz_curve(_oof_scored(spark, data_dir), [P.FILE])
    return curve.select(P.FILE, "customer_ID", "rank", "target", "weight", "cum_weight",
                        "cum_positives", "weight_share", "positive_share")


def _metrics(spark, data_dir):
    return M.rank_metrics(M.lorenz_curve(_oof_scored(spark, data_dir), [P.FILE]), [P.FILE])


def top_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of defaulters in the top 4% of weight, per out-of-fold file."""
    return _metrics(spark, data_dir).select(P.FILE, "top_capture")


def weighted_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised weighted Gini, per out-of-fold file."""
    return _metrics(spark, data_dir).select(P.FILE, "gini")


def rank_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competition rank score, per out-of-fold file."""
    return _metrics(spark, data_dir)


def rank_score_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank score with the closed-form Gini maximum, per out-of-fold file."""
    return M.rank_score_fast(M.lorenz_curve(_oof_scored(spark, data_dir), [P.FILE]), [P.FILE])


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean binary cross-entropy, per out-of-fold file."""
    return M.log_loss(_oof_scored(spark, data_dir), [P.FILE])


def calibrate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's test predictions as probabilities that fit its out-of-fold outcomes.

    The probabilities of every test file are also written as CSV.
    """
    files = prediction_files(spark, data_dir)
    names = {row[0] for row in files.select(P.FILE).distinct().collect()}
    observed, parts = _oof_scored(spark, data_dir), []
    for test in sorted(name for name in names if name.startswith("test_")):
        own = test.replace("test_", "oof_", 1)
        if own in names:
            scored = files.where(F.col(P.FILE) == test).dropDuplicates(["customer_ID"])
            part = CAL.calibrated(observed.where(F.col(P.FILE) == own), scored)
            parts.append(part.select(P.FILE, "customer_ID", "prediction", "probability"))
            sinks.write_csv(parts[-1].select("customer_ID", F.col("probability").alias("prediction")),
                            work_dir(spark, "calibrated", test))
    if not parts:
        return files.limit(0).select(P.FILE, "customer_ID", "prediction", F.lit(None).cast("double").alias("probability"))
    return reduce(DataFrame.unionByName, parts)


# ---- customer samples and folds --------------------------------------------

def sample_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of 2,000 labelled customers for a quick debug run."""
    return SM.sample_customers(labels(spark, data_dir))


def labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    stmts, spec = train_statements(spark, data_dir)
    keys = stmts.where(F.col(spec.key).isNotNull()).select(spec.key).distinct()
    return labels(spark, data_dir).join(keys, spec.key)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five shuffled folds of the labelled customers, keeping the class ratio."""
    return SM.stratified_folds(labelled_customers(spark, data_dir))


# ---- training logs -------------------------------------------------------

def _series(spark, data_dir):
    return E.validation_series(R.read_eval_history(spark, table(data_dir, "eval_history")))


def best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early stopping with patience 600 on each validation rank-score series."""
    return E.early_stopping(_series(spark, data_dir))


def checkpoint_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds whose model would be saved as a new high-scoring checkpoint."""
    return E.checkpoint_selection(_series(spark, data_dir))


def cv_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the mean over folds of each fold's validation score."""
    return E.cv_score(_series(spark, data_dir))


def fold_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and fold, the score of the stored predictions next to the logged one.

    A difference means that the stored predictions are not those of the
    logged run. Customers without a fold are left out.
    """
    folds = spark.read.parquet(table(data_dir, "cv_folds")).select("customer_ID", "fold").distinct()
    model = F.when(F.col(P.FILE) == "oof_a", "model_a").when(F.col(P.FILE) == "oof_b", "model_b")
    scored = (_oof_scored(spark, data_dir).withColumn("model_name", model)
              .where("model_name is not null").join(folds, "customer_ID"))
    keys = ["model_name", "fold"]
    stored = M.rank_metrics(M.lorenz_curve(scored, keys), keys).select(
        *keys, "customers", F.col("score").alias("oof_score"))
    logged = E.fold_scores(_series(spark, data_dir)).select(*keys, F.col("value").alias("logged_score"))
    rows = stored.join(logged, keys, "full").select(
        *keys, F.coalesce("customers", F.lit(0)).cast("long").alias("customers"), "oof_score",
        "logged_score", (F.col("oof_score") - F.col("logged_score")).alias("difference"))
    mean = rows.groupBy("model_name").agg(
        F.when(F.count("oof_score") == F.count("*"), F.avg("oof_score")).alias("mean_oof_score"))
    return rows.join(mean, "model_name").select(*rows.columns, "mean_oof_score")


# ---- feature tables ----------------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str) -> list:
    """What the feeds and labels hold now: their files with sizes and times.

    Stored features and models are found by this, so replaced or added
    files lead to new ones while a stopped run still resumes.
    """
    return [data_dir, *(sinks.file_listing(spark, delivered(spark, data_dir, name))
                        for name in ("train_statements", "test_statements", "train_labels"))]


def _features_path(spark: SparkSession, data_dir: str, which: str) -> str:
    return work_dir(spark, "features", TR.fingerprint(_inputs(spark, data_dir)), which)


def train_feature_table(spark: SparkSession, data_dir: str, reuse: bool = False) -> DataFrame:
    """Build, store and reload the wide labelled training feature table.

    With ``reuse`` the newest committed table built from ``data_dir`` is
    read instead when there is one, as the trainers do.
    """
    path = _features_path(spark, data_dir, "train")
    if reuse and sinks.latest_version(spark, path):
        return sinks.read_latest(spark, path)
    stmts, spec = train_statements(spark, data_dir)
    wide = FE.build_features(stmts, spec, labels(spark, data_dir))
    return FE.write_features(wide, path)


def test_feature_table(spark: SparkSession, data_dir: str, reuse: bool = False) -> DataFrame:
    """Build, store and reload the wide test feature table."""
    path = _features_path(spark, data_dir, "test")
    if reuse and sinks.latest_version(spark, path):
        return sinks.read_latest(spark, path)
    stmts, spec = test_statements(spark, data_dir)
    return FE.write_features(FE.build_features(stmts, spec), path)


def build_train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled feature row per training customer, in long form."""
    return FE.long_features(train_feature_table(spark, data_dir))


def build_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per test customer, in long form."""
    return FE.long_features(test_feature_table(spark, data_dir))


def feature_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric model input: train and test missing share, mean, spread and mean shift.

    A feed change (a column rescaled, emptied or re-coded) shows up here
    before the test rows are scored with models fitted on training rows.
    """
    return FE.feature_drift(train_feature_table(spark, data_dir, reuse=True),
                            test_feature_table(spark, data_dir, reuse=True))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled model inputs, imputed and narrowed, in long form."""
    matrix = FE.training_matrix(train_feature_table(spark, data_dir))
    return FE.long_features(matrix).select(
        "customer_ID", "feature", F.col("value").cast("float").alias("value"), "target")


def redundant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of model inputs with a correlation of at least 0.95 in magnitude."""
    matrix = FE.training_matrix(train_feature_table(spark, data_dir, reuse=True))
    return RD.redundant_features(matrix, FE.model_inputs(matrix))


# ---- cross-validated training and scoring ---------------------------------

def _settings(settings: TR.BoostingSettings, rounds: int | None) -> TR.BoostingSettings:
    return settings if rounds is None else TR.with_rounds(settings, rounds)


def _model_folder(spark: SparkSession, data_dir: str, settings, model_name: str, tag: str = "full") -> str:
    return TR.model_folder(work_dir(spark, "models"), model_name,
                           TR.fingerprint(_inputs(spark, data_dir), tag, settings))


def _cv(spark: SparkSession, data_dir: str, settings, model_name: str,
        sample: bool = False) -> TR.CrossValidation:
    stmts, spec = train_statements(spark, data_dir)
    matrix = FE.training_matrix(train_feature_table(spark, data_dir, reuse=True))
    labelled = matrix.select("customer_ID", "target")
    if sample:
        picked = SM.sample_customers(labels(spark, data_dir)).select("customer_ID")
        labelled = labelled.join(picked, "customer_ID")
        matrix = matrix.join(picked, "customer_ID")
    folds = SM.stratified_folds(labelled)
    features = FE.model_inputs(matrix)
    folder = _model_folder(spark, data_dir, settings, model_name, "debug" if sample else "full")
    cv = TR.cross_validate(matrix, folds, features, list(spec.categorical), settings,
                           model_name, folder)
    sinks.write_csv(cv.oof.select("customer_ID", "target", "prediction"), f"{folder}/oof")
    sinks.write_versioned(cv.fold_scores, f"{folder}/fold_scores")
    sinks.write_versioned(E.checkpoint_selection(E.validation_series(cv.log)),
                          f"{folder}/checkpoints")
    if not sinks.path_exists(spark, f"{folder}/FINISHED"):
        sinks.write_text_file(spark, f"{folder}/FINISHED", "predictions, scores and checkpoints are written")
    return cv


def categorical_cv(spark: SparkSession, data_dir: str, rounds: int | None = None) -> TR.CrossValidation:
    return _cv(spark, data_dir, _settings(TR.CATEGORICAL_GBT, rounds), "model_a")


def numeric_cv(spark: SparkSession, data_dir: str, rounds: int | None = None) -> TR.CrossValidation:
    return _cv(spark, data_dir, _settings(TR.NUMERIC_GBT, rounds), "model_b")


def _fold_models(spark: SparkSession, data_dir: str, settings, model_name: str):
    """The saved fold models and their folder; an unfinished or missing run is finished first."""
    folder = _model_folder(spark, data_dir, settings, model_name)
    if sinks.path_exists(spark, f"{folder}/FINISHED"):
        return TR.load_folds(spark, folder), folder
    cv = _cv(spark, data_dir, settings, model_name)
    return list(zip(cv.models, cv.meta, strict=True)), folder


def train_categorical_gbt_cv(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Out-of-fold predictions of the categorical-split boosted-tree model.

    ``rounds`` replaces the settings' number of boosting rounds, here and in
    the other training and scoring jobs.
    """
    return categorical_cv(spark, data_dir, rounds).oof


def train_numeric_gbt_cv(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Out-of-fold predictions of the depth-limited model cut at its best round."""
    return numeric_cv(spark, data_dir, rounds).oof


def debug_cv_run(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """The categorical cross-validation on a seeded 2,000-customer sample."""
    return _cv(spark, data_dir, _settings(TR.CATEGORICAL_GBT, rounds), "model_a", sample=True).oof


def staged_scores(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Per model, fold and round: train and valid rank score and log loss."""
    return categorical_cv(spark, data_dir, rounds).log.unionByName(numeric_cv(spark, data_dir, rounds).log)


def feature_importance(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Per fold model of both families: split count of every input feature."""
    parts = []
    for settings, name in ((TR.CATEGORICAL_GBT, "model_a"), (TR.NUMERIC_GBT, "model_b")):
        models, _ = _fold_models(spark, data_dir, _settings(settings, rounds), name)
        parts.append(TR.split_counts(spark, models, name))
    return parts[0].unionByName(parts[1])


def _predict_test(spark: SparkSession, data_dir: str, settings, model_name: str) -> DataFrame:
    models, folder = _fold_models(spark, data_dir, settings, model_name)
    test = test_feature_table(spark, data_dir, reuse=True)
    out = TR.fold_average(models, FE.scoring_matrix(test, models[0][1]["features"]))
    sinks.write_csv(out, f"{folder}/test_predictions")
    return out


def predict_test_categorical(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Mean probability of the five categorical fold models on test customers."""
    return _predict_test(spark, data_dir, _settings(TR.CATEGORICAL_GBT, rounds), "model_a")


def predict_test_numeric(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Mean probability of the five depth-limited fold models, each at its best round."""
    return _predict_test(spark, data_dir, _settings(TR.NUMERIC_GBT, rounds), "model_b")


def submission_from_feeds(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """The blended submission, from features and models made from the feeds as they are now."""
    own = [job(spark, data_dir, rounds).select(F.lit(name).alias(P.FILE), "customer_ID", "prediction")
           for name, job in (("test_a", predict_test_categorical), ("test_b", predict_test_numeric))]
    public = prediction_files(spark, data_dir).where(F.col(P.FILE).isin("public_a", "public_b"))
    files = public.unionByName(own[0]).unionByName(own[1])
    out = P.blend(P.aligned_predictions(submission_template(spark, data_dir), files))
    folder = work_dir(spark, "submission_from_feeds")
    stored = spark.read.schema(out.schema).parquet(sinks.write_versioned(out, f"{folder}/table"))
    sinks.write_csv(stored, f"{folder}/csv")
    return stored


# ---- streams -----------------------------------------------------------------

def _stream_root(spark: SparkSession, data_dir: str, name: str) -> str:
    return work_dir(spark, "streams", TR.fingerprint(data_dir), name)


def _train_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table(data_dir, "train_statements")
    if sinks.is_folder(spark, path):
        return ING.statement_stream(spark, path, "*.parquet")
    return ING.statement_stream(spark, data_dir.rstrip("/"), "train_statements.parquet")


def stream_statement_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the training feed into a clean statement table; long form of it."""
    paths = ING.StreamPaths(_stream_root(spark, data_dir, "ingest"))
    ING.ingest(spark, _train_stream(spark, data_dir), paths)
    return ING.clean_long(ING.clean_table(spark, paths))


def stream_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer summary of the training feed, kept by upserts from the stream."""
    root = _stream_root(spark, data_dir, "summary")
    SUM.summarize(spark, _train_stream(spark, data_dir), root)
    return SUM.current_summary(spark, root)


def incremental_feature_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training feature table maintained batch by batch from the stream; long form."""
    root = _stream_root(spark, data_dir, "incremental")
    INC.maintain(spark, _train_stream(spark, data_dir), labels(spark, data_dir), root)
    return FE.long_features(INC.current_features(spark, root))


def approx_rank_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank score per out-of-fold file from prediction bins, without ranking rows."""
    return M.approx_rank_metrics(_oof_scored(spark, data_dir), [P.FILE])
