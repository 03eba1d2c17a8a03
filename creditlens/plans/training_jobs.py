"""Training, cross-validation and tuning jobs.

Features are built and split once and kept on executors (memory, then disk)
for every fit.  Independent fits (cross-validation folds, search trials) are
submitted concurrently from a small thread pool: Spark runs jobs from several
threads at once, so fits share the cluster instead of queueing.  Only metric
rows (one per fold or trial) come back to the driver.
"""

from __future__ import annotations

import itertools
import json
import logging
import random
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.operators import features as feat
from creditlens.operators import metrics as M
from creditlens.operators import models
from creditlens.operators import sampling
from creditlens.operators import trees
from creditlens.plans import inputs
from creditlens.plans.sampling_jobs import prepare_data
from creditlens.plans.search_journal import Journal
from creditlens.schema import DEFAULT_FEATURES, KEY, LABEL, SERVING_THRESHOLD, FeatureSpec
from creditlens.session import ensure_checkpoint_dir, fresh_dir, work_dir

log = logging.getLogger("creditlens")

PARALLEL_FITS = 8  # fits submitted at once; each holds its trees on the driver


def prepared(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 101,
             report=False, spec: FeatureSpec = DEFAULT_FEATURES) -> DataFrame:
    """The model's columns with their train/test split, persisted for repeated fits.

    Only those columns are read: a model without card features leaves the card
    history alone.
    """
    ensure_checkpoint_dir(spark)
    apps = inputs.applications(spark, data_dir, report=report)
    cards = inputs.cards(spark, data_dir, report=report)
    wanted = dict.fromkeys([KEY, LABEL, "split", *spec.columns()])
    return prepare_data(apps, cards, test_size, seed).select(*wanted).persist(StorageLevel.MEMORY_AND_DISK)


def _test_predictions(model, test: DataFrame, cutoff: float = 0.5) -> DataFrame:
    scored = models.predict(model, test, [KEY, LABEL])
    return scored.select(KEY, LABEL, "probability",
                         F.when(F.col("probability") > F.lit(cutoff), 1).otherwise(0).alias("prediction"))


def train_and_score(spark: SparkSession, data_dir: str, algorithm: str, settings: dict,
                    spec: FeatureSpec = DEFAULT_FEATURES, seed: int = 42) -> DataFrame:
    """Fit on the train split, score the test split (probability, prediction at > 0.5)."""
    data = prepared(spark, data_dir, spec=spec)
    pipeline, unmapped = models.build_pipeline(algorithm, settings, spec, seed=seed)
    if unmapped:
        log.warning("settings without a Spark ML counterpart, not applied: %s", unmapped)
    model = models.fit(pipeline, data.where(F.col("split") == "train"))
    scored = _test_predictions(model, data.where(F.col("split") == "test")).checkpoint()
    data.unpersist()
    return scored


def train_boosted_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped boosted model: 300 trees, at most 15 leaves, rate 0.05."""
    return train_and_score(spark, data_dir, "lightgbm", models.SHIPPED_SETTINGS)


def train_boosted_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees limited by depth: 100 trees, depth 6, rate 0.3."""
    return train_and_score(spark, data_dir, "xgboost", models.DEPTH_BOOSTED_DEFAULTS)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random forest of 100 trees of unlimited depth."""
    return train_and_score(spark, data_dir, "random_forest", models.FOREST_DEFAULTS)


def model_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit (20 trees), save with preprocessing and the 0.42 threshold, load, and
    score the applications to score with both copies."""
    data = prepared(spark, data_dir)
    settings = dict(models.SHIPPED_SETTINGS, n_estimators=20)
    pipeline, _ = models.build_pipeline("lightgbm", settings, threshold=SERVING_THRESHOLD)
    model = models.fit(pipeline, data.where(F.col("split") == "train"))
    path = path or f"{work_dir(spark)}/roundtrip_model"
    models.save(model, path)
    loaded = models.load(path)
    apps = feat.inference_features(inputs.applications(spark, data_dir, labelled=False),
                                   inputs.cards(spark, data_dir))
    cols = apps.columns
    before = model.transform(apps).select(*cols, F.col("default_probability").alias("probability_before"))
    after = loaded.transform(before).select(KEY, "probability_before",
                                            F.col("default_probability").alias("probability_after"))
    return after.withColumn("threshold", F.lit(models.serving_threshold(loaded)))


# ---------------------------------------------------------------- evaluation helpers

def split_report(scored: DataFrame, group: list[str]) -> DataFrame:
    """Rows, metrics at > 0.5, AUC and F1-best threshold per group."""
    scored = scored.select(*group, F.col(LABEL).alias("actual"), "probability")
    conf = M.confusion(scored, group, cutoff=0.5).select(
        *group, F.col("n").alias("rows"), "accuracy", "precision", "recall", "f1")
    cum = M.cumulative(M.score_counts(scored, group), group)
    auc = M.roc_auc(cum, group).select(*group, "auc")
    best = M.best_threshold(cum, group).select(
        *group, F.col("threshold").alias("best_threshold"), F.col("f1").alias("best_f1"))
    return conf.join(auc, group, "left").join(best, group, "left")


def _scores(metric: str, scored: DataFrame, group: list[str]) -> dict[tuple, float | None]:
    """One metric per group of a scored DataFrame (``actual``, ``probability``)."""
    if metric == "roc_auc":
        table = M.roc_auc(M.cumulative(M.score_counts(scored, group), group), group).withColumnRenamed("auc", metric)
    elif metric in ("accuracy", "precision", "recall", "f1"):
        table = M.confusion(scored, group, cutoff=0.5)
    else:
        raise ValueError(f"unknown metric {metric!r}")
    return {tuple(r[c] for c in group): r[metric] for r in table.collect()}


def train_default_model(spark: SparkSession, data_dir: str, output: str | None = None,
                        spec: FeatureSpec = DEFAULT_FEATURES, algorithm: str = "lightgbm",
                        settings: dict | None = None, test_size: float = 0.2, seed: int = 101,
                        threshold_split: str = "test") -> DataFrame:
    """End-to-end training of the default model.

    Loads and checks both tables, builds features, splits, fits preprocessing
    and the classifier on the train split, reports metrics for both splits,
    picks the F1-best threshold on ``threshold_split``, saves the model with that
    threshold, and writes ROC and precision-recall points and the train-split
    SHAP importance beside it.
    """
    out = (output or f"{work_dir(spark)}/default_model").rstrip("/")
    data = prepared(spark, data_dir, test_size, seed, report=None, spec=spec)
    pipeline, unmapped = models.build_pipeline(algorithm, settings or models.SHIPPED_SETTINGS, spec)
    if unmapped:
        log.warning("model settings without a counterpart: %s", unmapped)
    model = models.fit(pipeline, data.where(F.col("split") == "train"))
    scored = models.predict(model, data, [KEY, LABEL, "split"]).withColumnRenamed("split", "data_split")
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    report = split_report(scored, ["data_split"])
    chosen = report.where(F.col("data_split") == threshold_split).first()
    threshold = chosen["best_threshold"] if chosen and chosen["best_threshold"] is not None else 0.5
    model.stages[-1].set(model.stages[-1].threshold, float(threshold))
    models.save(model, f"{out}/model")
    curves = scored.select("data_split", F.col(LABEL).alias("actual"), "probability")
    cum = M.cumulative(M.score_counts(curves, ["data_split"]), ["data_split"])
    M.roc_curve(cum, ["data_split"]).write.mode("overwrite").parquet(f"{out}/roc_curve")
    M.pr_curve(cum, ["data_split"]).write.mode("overwrite").parquet(f"{out}/pr_curve")
    explained = shap_values_of(spark, model, f"{out}/model", data.where(F.col("split") == "train"), [KEY])
    mean_importance(explained).write.mode("overwrite").parquet(f"{out}/shap_importance")
    report = report.checkpoint()
    for kept in (data, scored):
        kept.unpersist()
    return report.select("data_split", "rows", "accuracy", "precision", "recall", "f1", "auc",
                         "best_threshold", "best_f1")


def shap_values_of(spark: SparkSession, model, model_path: str, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, ``feature``, ``shap`` and ``base_value`` for each row and source feature.

    SHAP values are computed per vector slot, on the log-odds of boosted trees and on the
    probability of a forest, and summed over the slots of one feature (one-hot blocks).
    """
    ensemble = trees.load_ensemble(models.node_table(spark, model, model_path))
    assembler = models.assembler_of(model)
    slots = [f"_slot{i}" for i in range(len(assembler.slot_names()))]
    vectors = assembler.transform(rows).select(
        *keep, *[F.col("features")[i].alias(s) for i, s in enumerate(slots)])
    explained = trees.explain(vectors, ensemble, keep, price_logged=True, feature_order=slots)
    sources = assembler.slot_sources()
    per_feature = F.array(*[
        F.struct(F.lit(name).alias("feature"),
                 sum((F.col("shap")[i] for i, src in enumerate(sources) if src == name), F.lit(0.0)).alias("shap"))
        for name in sorted(set(sources))])
    return (explained.select(*keep, F.explode(per_feature).alias("e")).select(*keep, "e.*")
            .withColumn("base_value", F.lit(ensemble.base_value())))


def mean_importance(explained: DataFrame) -> DataFrame:
    """Mean |SHAP| per feature."""
    return explained.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))


def explain_random_forest(spark: SparkSession, data_dir: str, n_trees: int = 300, max_depth: int = 9,
                          output: str | None = None) -> DataFrame:
    """Fit a random forest and explain its probability of every held-out applicant.

    The forest, the SHAP values and their mean per feature are written under ``output``.
    """
    out = (output or fresh_dir(spark, "forest")).rstrip("/")
    data = prepared(spark, data_dir)
    pipeline, _ = models.build_pipeline("random_forest", {"n_estimators": n_trees, "max_depth": max_depth})
    model = models.fit(pipeline, data.where(F.col("split") == "train"))
    models.save(model, f"{out}/model")
    names = list(DEFAULT_FEATURES.numeric)
    held_out = data.where(F.col("split") == "test").select(KEY, *names)
    scored = models.predict(model, held_out, [KEY, *names]).drop("decision")
    explained = shap_values_of(spark, model, f"{out}/model", scored, [KEY, *names, "probability"])
    value = F.coalesce(*[F.when(F.col("feature") == c, F.col(c).cast("double")) for c in names])
    explained.select(KEY, "feature", value.alias("value"), "shap", "base_value", "probability").write.parquet(
        f"{out}/shap_values")
    data.unpersist()
    explained = spark.read.parquet(f"{out}/shap_values")
    mean_importance(explained).write.parquet(f"{out}/shap_importance")
    return explained


# ---------------------------------------------------------------- feature selection

HISTORY_FEATURES = FeatureSpec(
    numeric=(*DEFAULT_FEATURES.numeric, "utilization", "max_utilization", "mob", "max_install", "amt_prin_bal_pay_avg"),
    categorical=("max_dpd_ind", "min_pay_ind", "min_pay_2p5_ind"))


def feature_sets(application_columns: list[str]) -> dict[str, FeatureSpec]:
    """Growing sets of model inputs: the shipped ones, with card history, and with all
    details of the applicant."""
    indicators = [c for c in application_columns if c.startswith(("flag_", "reg_", "live_"))]
    details = FeatureSpec(
        numeric=(*HISTORY_FEATURES.numeric, "years_employed"),
        categorical=(*HISTORY_FEATURES.categorical, "employment_bkt", "occupation_type", "name_education_type", *indicators),
        ordinal=("cnt_children", "cnt_fam_members"))
    return {"shipped": DEFAULT_FEATURES, "history": HISTORY_FEATURES, "all": details}


def compare_feature_sets(spark: SparkSession, data_dir: str, settings: dict | None = None) -> DataFrame:
    """Train the shipped model on each feature set and report how well it ranks defaults.

    The features are built and split once; the fits run at the same time.
    """
    ensure_checkpoint_dir(spark)
    apps = inputs.applications(spark, data_dir)
    sets, path = feature_sets(apps.columns), fresh_dir(spark, "feature_sets")
    made = feat.FEATURE_COLUMNS
    carried = [c for c in sets["all"].columns() if c not in made]
    data = prepare_data(apps, inputs.cards(spark, data_dir), carry=carried).persist(StorageLevel.MEMORY_AND_DISK)
    data.count()

    def run(name: str) -> None:
        pipeline, _ = models.build_pipeline("lightgbm", settings or models.SHIPPED_SETTINGS, sets[name])
        model = models.fit(pipeline, data.where(F.col("split") == "train"))
        models.predict(model, data, [LABEL, "split"]).write.parquet(f"{path}/feature_set={name}")

    with ThreadPoolExecutor(len(sets)) as pool:
        list(pool.map(run, sets))
    data.unpersist()
    report = split_report(spark.read.parquet(path), ["feature_set", "split"])
    of = lambda split, column: F.max(F.when(F.col("split") == split, F.col(column)))
    sizes = F.create_map(*[F.lit(x) for name, spec in sets.items() for x in (name, len(spec.columns()))])
    return report.groupBy("feature_set").agg(
        of("train", "rows").alias("train_rows"), of("test", "rows").alias("test_rows"), of("train", "auc").alias("train_auc"),
        of("test", "auc").alias("test_auc"), of("test", "f1").alias("test_f1")).select(
        "feature_set", sizes[F.col("feature_set")].cast("int").alias("features"), "train_rows", "test_rows", "train_auc",
        "test_auc", "test_f1")


# ---------------------------------------------------------------- cross-validation

def _fold_frames(spark: SparkSession, data_dir: str, k: int, seed: int, spec: FeatureSpec) -> DataFrame:
    data = prepared(spark, data_dir, spec=spec)
    train = data.where(F.col("split") == "train").drop("split")
    folded = sampling.stratified_folds(train, k, seed)
    return folded.persist(StorageLevel.MEMORY_AND_DISK)


def _fold_vectors(folded: DataFrame, fold: int, spec: FeatureSpec) -> DataFrame:
    """All rows as model vectors, with preprocessing fitted outside ``fold``; kept for many fits."""
    assembler = models.assembler(spec).fit(folded.where(F.col("fold") != fold))
    vectors = assembler.transform(folded).select(KEY, LABEL, "fold", "vector")
    return models.in_training_order(vectors).persist(StorageLevel.MEMORY_AND_DISK)


def _fit_and_score(vectors: DataFrame, fold: int, algorithm: str, settings: dict, path: str,
                   fit: str = "") -> tuple[float, float]:
    """Fit outside ``fold`` and write all rows' scores to ``path``; seconds taken by each."""
    start = time.perf_counter()
    clf, _ = models.classifier(algorithm, settings)
    model = models.fit_classifier(clf, vectors.where(F.col("fold") != fold))
    fitted = time.perf_counter()
    side = F.when(F.col("fold") == fold, "test").otherwise("train")
    (model.transform(vectors).select(F.lit(fit).alias("fit"), side.alias("side"), F.col(LABEL).alias("actual"),
                                     vector_to_array("probability")[1].alias("probability"))
     .write.parquet(path))
    return fitted - start, time.perf_counter() - fitted


CV_SCHEMA = T.StructType([
    T.StructField("fold", T.IntegerType()), T.StructField("side", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("auc", T.DoubleType()),
    T.StructField("f1", T.DoubleType()), T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()), T.StructField("fit_seconds", T.DoubleType()),
    T.StructField("score_seconds", T.DoubleType()),
])


def cross_validate(spark: SparkSession, data_dir: str, algorithm: str = "lightgbm",
                   settings: dict | None = None, spec: FeatureSpec = DEFAULT_FEATURES, k: int = 5,
                   seed: int = 101, parallelism: int = PARALLEL_FITS) -> DataFrame:
    """Per (fold, side): rows, AUC, F1, precision, recall and timings."""
    folded = _fold_frames(spark, data_dir, k, seed, spec)
    settings, path = settings or models.SHIPPED_SETTINGS, fresh_dir(spark, "cross_validation")

    def run(fold: int) -> tuple[float, float]:
        vectors = _fold_vectors(folded, fold, spec)
        seconds = _fit_and_score(vectors, fold, algorithm, settings, f"{path}/fold={fold}")
        vectors.unpersist()
        return seconds

    with ThreadPoolExecutor(parallelism) as pool:
        seconds = list(pool.map(run, range(k)))
    folded.unpersist()
    # All folds and sides in one grouped pass.
    sides = {(r["fold"], r["side"]): r.asDict()
             for r in split_report(spark.read.parquet(path).withColumnRenamed("actual", LABEL), ["fold", "side"]).collect()}
    rows = [(fold, side, *[sides.get((fold, side), {}).get(m) for m in ("rows", "auc", "f1", "precision", "recall")],
             *seconds[fold]) for fold in range(k) for side in ("train", "test")]
    table = spark.createDataFrame(rows, CV_SCHEMA)
    summary = (table.groupBy("side").agg(*[F.avg(m).alias(f"mean_{m}") for m in ("auc", "f1", "precision", "recall")],
                                         *[F.stddev_pop(m).alias(f"std_{m}") for m in ("auc", "f1", "precision", "recall")])
               .collect())
    for s in summary:
        log.info("cross-validation %s: %s", s["side"], s.asDict())
    return table


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validation of the shipped model on the train split."""
    return cross_validate(spark, data_dir)


# ---------------------------------------------------------------- random search

# Search space of the boosted model (leaf-limited boosting), in the settings' names.
SEARCH_SPACE = {
    "n_estimators": [50, 100, 200, 300, 500],
    "num_leaves": [15, 31, 63, 127],
    "max_depth": [3, 5, 7, 9, 11, -1],
    "learning_rate": [0.01, 0.05, 0.1, 0.2],
    "subsample": [0.6, 0.7, 0.8, 0.9, 1.0],
    "colsample_bytree": [0.6, 0.7, 0.8, 0.9, 1.0],
    "min_child_samples": [5, 10, 20, 30],
    "reg_alpha": [0, 0.1, 0.5, 1.0],
    "reg_lambda": [0, 0.1, 0.5, 1.0],
}


# Search space of the random forest.
FOREST_SPACE = {
    "n_estimators": [50, 100, 200, 300, 500],
    "max_depth": [5, 10, 15, 20, 25, 30, None],
    "min_samples_split": [2, 5, 10, 15, 20],
    "min_samples_leaf": [1, 2, 4, 8, 10],
    "max_features": ["sqrt", "log2", "all"],
    "bootstrap": [True, False],
    "class_weight": ["balanced", None],
}

# Search space of the boosted model limited by depth.
DEPTH_SPACE = {
    "n_estimators": [50, 100, 200, 300, 500],
    "max_depth": [3, 5, 7, 9, 11],
    "learning_rate": [0.01, 0.05, 0.1, 0.2],
    "subsample": [0.6, 0.7, 0.8, 0.9, 1.0],
    "colsample_bytree": [0.6, 0.7, 0.8, 0.9, 1.0],
    "min_child_weight": [1, 3, 5, 7],
    "gamma": [0, 0.1, 0.2, 0.3, 0.4],
}

SPACES = {"lightgbm": SEARCH_SPACE, "random_forest": FOREST_SPACE, "xgboost": DEPTH_SPACE}


def setting_text(value) -> str:
    """A setting's value as the trial table shows it: 0.1, sqrt, true or none."""
    if value is None:
        return "none"
    return value if isinstance(value, str) else json.dumps(value)


def settings_from_text(params: dict[str, str], space: dict) -> dict:
    """The settings of ``space`` that a trial table shows as ``params``."""
    return {name: next(v for v in space[name] if setting_text(v) == text) for name, text in params.items()}


def sample_settings(n: int = 20, seed: int = 42, space: dict = SEARCH_SPACE) -> list[dict]:
    """``n`` distinct settings drawn uniformly from the grid with a seeded generator."""
    names = list(space)
    sizes = [len(space[k]) for k in names]
    total = 1
    for s in sizes:
        total *= s
    picks = random.Random(seed).sample(range(total), min(n, total))
    out = []
    for index in picks:
        setting = {}
        for name, size in zip(reversed(names), reversed(sizes)):
            index, pos = divmod(index, size)
            setting[name] = space[name][pos]
        out.append({k: setting[k] for k in names})
    return out


SEARCH_SCHEMA = T.StructType([
    T.StructField("trial", T.IntegerType()), T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("fold", T.IntegerType()), T.StructField("test_score", T.DoubleType()),
    T.StructField("train_score", T.DoubleType()), T.StructField("fit_seconds", T.DoubleType()),
    T.StructField("score_seconds", T.DoubleType()),
])


def random_search_table(spark: SparkSession, data_dir: str, n_trials: int = 20, k: int = 5,
                        seed: int = 42, fold_seed: int = 101, metric: str = "roc_auc",
                        spec: FeatureSpec = DEFAULT_FEATURES, parallelism: int = PARALLEL_FITS,
                        algorithm: str = "lightgbm", space: dict | None = None,
                        journal: str | None = None) -> DataFrame:
    """Cross-validate ``n_trials`` sampled settings on shared stratified folds.

    Finished fits are kept in a journal under ``journal`` (default: the work folder).  A
    search over the same rows takes them from there, so one that was stopped continues and
    one that was finished is not repeated.  Preprocessing depends on the fold only and is
    fitted once for all trials.
    """
    folded = _fold_frames(spark, data_dir, k, fold_seed, spec)
    settings = sample_settings(n_trials, seed, space or SPACES[algorithm])
    unmapped = models.classifier(algorithm, settings[0])[1]
    if unmapped:
        log.warning("search settings without a counterpart: %s", sorted(unmapped))
    kept = Journal.of(folded, journal)
    done = kept.finished()
    tasks = {(trial, fold): kept.key(algorithm, dict(settings[trial], random_state=42), fold)
             for trial, fold in itertools.product(range(len(settings)), range(k))}
    open_folds = {fold for (_, fold), key in tasks.items() if key not in done}
    vectors = {fold: _fold_vectors(folded, fold, spec) for fold in open_folds}

    def run(task: tuple[int, int]) -> dict:
        (trial, fold), key = task, tasks[task]
        if key in done:
            return done[key]
        fit, path = kept.new_scores()
        seconds = _fit_and_score(vectors[fold], fold, algorithm, dict(settings[trial], random_state=42), path, fit)
        return kept.record(fit, key, *seconds)

    with ThreadPoolExecutor(parallelism) as pool:
        records = list(pool.map(run, tasks))
    for cached in (folded, *vectors.values()):
        cached.unpersist()
    # All trials, folds and sides in one grouped pass.
    scores = _scores(metric, kept.scores([r["fit"] for r in records]), ["fit", "side"])
    rows = [(trial, {name: setting_text(v) for name, v in settings[trial].items()}, fold,
             scores.get((r["fit"], "test")), scores.get((r["fit"], "train")), r["fit_seconds"], r["score_seconds"])
            for (trial, fold), r in zip(tasks, records)]
    return spark.createDataFrame(rows, SEARCH_SCHEMA)


def random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty sampled boosted settings, five stratified folds each, scored by AUC."""
    return random_search_table(spark, data_dir)


def summarize_trials(search: DataFrame, k: int = 5) -> DataFrame:
    """One row per trial: fold scores, means and population deviations, rank."""
    def fold_col(c, f):
        return F.max(F.when(F.col("fold") == f, F.col(c)))
    table = search.groupBy("trial").agg(
        F.first("params").alias("params"),
        F.avg("fit_seconds").alias("mean_fit_time"), F.stddev_pop("fit_seconds").alias("std_fit_time"),
        F.avg("score_seconds").alias("mean_score_time"), F.stddev_pop("score_seconds").alias("std_score_time"),
        *[fold_col("test_score", f).alias(f"split{f}_test_score") for f in range(k)],
        F.avg("test_score").alias("mean_test_score"), F.stddev_pop("test_score").alias("std_test_score"),
        *[fold_col("train_score", f).alias(f"split{f}_train_score") for f in range(k)],
        F.avg("train_score").alias("mean_train_score"), F.stddev_pop("train_score").alias("std_train_score"))
    # One row per trial: a trial-sized window.
    from pyspark.sql import Window
    ranked = table.withColumn("rank_test_score", F.rank().over(
        Window.orderBy(F.col("mean_test_score").desc_nulls_last())).cast("int"))
    cols = ["trial", "params", "mean_fit_time", "std_fit_time", "mean_score_time", "std_score_time",
            *[f"split{f}_test_score" for f in range(k)], "mean_test_score", "std_test_score",
            "rank_test_score", *[f"split{f}_train_score" for f in range(k)], "mean_train_score",
            "std_train_score"]
    return ranked.select(*cols)


def tune_hyperparameters(spark: SparkSession, data_dir: str, n_trials: int = 20, k: int = 5,
                         metric: str = "roc_auc", output: str | None = None, algorithm: str = "lightgbm",
                         space: dict | None = None, journal: str | None = None) -> DataFrame:
    """Random search, the ranked trial table (written best first as CSV with a
    header), and the best setting refitted on the whole train split and saved.

    Fits that the journal already holds are not repeated (see ``random_search_table``).
    """
    out = (output or fresh_dir(spark, "tuning")).rstrip("/")
    space = space or SPACES[algorithm]
    search = random_search_table(spark, data_dir, n_trials, k, metric=metric, algorithm=algorithm, space=space,
                                 journal=journal)
    ranked = summarize_trials(search, k).orderBy("rank_test_score", "trial")
    ranked.write.mode("overwrite").parquet(f"{out}/trials")
    table = spark.read.parquet(f"{out}/trials")
    (table.withColumn("params", F.to_json("params")).coalesce(1).sortWithinPartitions("rank_test_score", "trial")
     .write.mode("overwrite").option("header", True).csv(f"{out}/trials_csv"))
    best = refit(spark, data_dir, table, f"{out}/best_model", algorithm, space)
    log.info("best settings %s, best score %s", best["best_params"], best["best_score"])
    return table


def _trial_scores(table: DataFrame) -> DataFrame:
    """The trial table without timings and the folds' training scores."""
    return table.select("trial", "params", *[f"split{f}_test_score" for f in range(5)], "mean_test_score",
                        "std_test_score", "rank_test_score", "mean_train_score")


def tune_random_forest(spark: SparkSession, data_dir: str, n_trials: int = 20, output: str | None = None,
                       space: dict | None = None, journal: str | None = None) -> DataFrame:
    """Random search over the forest's settings: fold scores, means and rank per trial.

    The trial table and the refitted best forest are written under ``output``.
    """
    return _trial_scores(tune_hyperparameters(spark, data_dir, n_trials, output=output, algorithm="random_forest",
                                              space=space, journal=journal))


def tune_boosted_depth(spark: SparkSession, data_dir: str, n_trials: int = 20, output: str | None = None,
                       space: dict | None = None, journal: str | None = None) -> DataFrame:
    """Random search over the settings of boosted trees limited by depth, otherwise as
    ``tune_random_forest``."""
    return _trial_scores(tune_hyperparameters(spark, data_dir, n_trials, output=output, algorithm="xgboost",
                                              space=space, journal=journal))


def refit(spark: SparkSession, data_dir: str, trials: DataFrame, path: str, algorithm: str = "lightgbm",
          space: dict | None = None) -> dict:
    """Refit the rank-1 trial (lowest trial number on ties) on the train split and save it."""
    top = trials.orderBy("rank_test_score", "trial").first()
    settings = settings_from_text(top["params"], space or SPACES[algorithm])
    data = prepared(spark, data_dir)
    pipeline, _ = models.build_pipeline(algorithm, dict(settings, random_state=42))
    model = models.fit(pipeline, data.where(F.col("split") == "train"))
    models.save(model, path)
    scored = models.predict(model, data.where(F.col("split") == "test"), ["split", LABEL])
    auc = _scores("roc_auc", scored.withColumnRenamed(LABEL, "actual"), ["split"]).get(("test",))
    data.unpersist()
    return {"best_trial": top["trial"], "best_params": top["params"], "best_score": top["mean_test_score"],
            "test_auc": auc}


REFIT_SCHEMA = T.StructType([
    T.StructField("best_trial", T.IntegerType()),
    T.StructField("best_params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("best_score", T.DoubleType()), T.StructField("test_auc", T.DoubleType()),
])


def refit_best_model(spark: SparkSession, data_dir: str, n_trials: int = 20, output: str | None = None,
                     space: dict | None = None, journal: str | None = None) -> DataFrame:
    """Refit the best setting of the random search on all training rows and save it.

    The trials come from the search's journal; only fits that it lacks are made.  The
    model is saved under ``output``, by default a new folder.
    """
    space = space or SEARCH_SPACE
    trials = summarize_trials(random_search_table(spark, data_dir, n_trials, space=space, journal=journal))
    best = refit(spark, data_dir, trials, output or fresh_dir(spark, "best_model"), space=space)
    row = (best["best_trial"], best["best_params"], best["best_score"], best["test_auc"])
    return spark.createDataFrame([row], REFIT_SCHEMA)
