"""Model jobs: split, standardize, fit the five regressors, compare and reduce.

All jobs share one design: the feature table, a split from the seed and the
movie id, and a standardization fitted on the training rows. Fitting is
distributed throughout: boosting from histograms that the tasks add up, L-BFGS
with per-partition gradients for the network and the kernel machine, and a tiled join for the
exact neighbours. Only model weights and small summaries reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.models import boosting, networks, neighbors, splits, tuning
from reelstat.models.design import KEY, TARGET, Scaler, feature_frame, feature_names, fit_scaler
from reelstat.models.evaluate import r2
from reelstat.models.pca import principal_components
from reelstat.operators.ranking import dense_codes
from reelstat.plans.preparation import FEATURE_CSV_SCHEMA, feature_table, features_from_tables, materialize
from reelstat.session import run_dir
from reelstat.sources.files import read_csv


@dataclass
class Design:
    frame: DataFrame  # KEY, TARGET, side, f0.., features (vector), x (array), _row
    names: list[str]
    scaler: Scaler

    @property
    def train(self) -> DataFrame:
        return self.frame.where(F.col("side") == "train")

    @property
    def valid(self) -> DataFrame:
        return self.frame.where(F.col("side") == "valid")


def design_of(features: DataFrame, seed: int = 0) -> Design:
    names = feature_names(features)
    frame = feature_frame(features, names, extra=[splits.side(F.col(KEY), seed).alias("side")])
    frame = materialize(frame.withColumn("_row", F.monotonically_increasing_id()))
    scaler = fit_scaler(frame.where(F.col("side") == "train"), names)
    frame = scaler.vector(frame).withColumn("x", vector_to_array("features")).withColumn("label", F.col(TARGET))
    return Design(materialize(frame), names, scaler)


def design_from_tables(spark: SparkSession, data_dir: str, seed: int = 0) -> Design:
    return design_of(features_from_tables(spark, data_dir), seed)


# ---------------------------------------------------------------- split and scaling


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Each movie id on the 'train' or 'valid' side, about 75/25."""
    return splits.holdout(features_from_tables(spark, data_dir), KEY, seed)


def cross_validation_folds(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Each training movie id in one of five folds."""
    return splits.folds_of(splits.holdout(features_from_tables(spark, data_dir), KEY, seed), KEY, seed)


def scaler_parameters(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Mean and population standard deviation of each model feature on the training rows."""
    d = design_from_tables(spark, data_dir, seed)
    return spark.createDataFrame(d.scaler.rows(), "feature string, mean double, scale double")


def pca_components(spark: SparkSession, data_dir: str, seed: int = 0, k: int = 17) -> DataFrame:
    """The top principal components of the centred, unscaled training features."""
    d = design_from_tables(spark, data_dir, seed)
    _, comps, variances = principal_components(d.train, len(d.names), d.scaler.mean, k)
    rows = [(i + 1, variances[i], [float(v) for v in comps[i]]) for i in range(len(variances))]
    return spark.createDataFrame(rows, "component int, variance double, loadings array<double>")


# ---------------------------------------------------------------- the five regressors


def _valid_out(pred: DataFrame) -> DataFrame:
    return pred.select(KEY, F.col("prediction").cast("double").alias("prediction"))


def knn_of(d: Design, k: int = 10) -> DataFrame:
    train = d.train.select("x", F.col("label").alias("y"))
    query = d.valid.select(F.col("_row").alias("qid"), "x")
    pred = neighbors.knn_predict(train, query, k=k, id_col="qid")
    return d.valid.select(KEY, "label", F.col("_row").alias("qid")).join(pred, "qid").drop("qid")


def approx_knn_of(d: Design, k: int = 10) -> DataFrame:
    train = d.train.select("x", F.col("label").alias("y"))
    query = d.valid.select(F.col("_row").alias("qid"), "x")
    pred = neighbors.approx_knn_predict(train, query, k=k, id_col="qid")
    return d.valid.select(KEY, "label", F.col("_row").alias("qid")).join(pred, "qid").drop("qid")


def svr_of(d: Design) -> DataFrame:
    dims = len(d.names)
    var = d.train.select(F.explode("x").alias("v")).agg(F.var_pop("v")).first()[0] or 1.0
    gamma = 1.0 / (dims * var)
    rows = d.train.select("x", F.col("label").alias("y")).persist()
    try:
        model = networks.fit_svr(rows, dims, gamma, C=1.0, epsilon=0.2)
    finally:
        rows.unpersist()
    return networks.predict_svr(d.valid.select(KEY, "label", "x"), model)


def fit_default_boosted(d: Design, seed: int = 0) -> boosting.Boosted:
    return boosting.fit_boosted(d.train, loss="squared", trees=100, depth=3, rate=0.1, min_leaf=1, seed=seed)


def boosted_of(d: Design, seed: int = 0) -> DataFrame:
    return fit_default_boosted(d, seed).predict(d.valid.select(KEY, "label", "features"))


def tree_of(d: Design) -> DataFrame:
    model = boosting.fit_tree(d.train, seed=0)
    return model.transform(d.valid.select(KEY, "label", "features"))


def mlp_of(d: Design) -> DataFrame:
    rows = d.train.select("x", F.col("label").alias("y")).persist()
    try:
        net = networks.fit_network(rows, len(d.names), hidden=(5, 2), alpha=1e-5, seed=1, max_iter=200)
    finally:
        rows.unpersist()
    return networks.predict_network(d.valid.select(KEY, "label", "x"), net)


def huber_of(d: Design, seed: int = 0) -> DataFrame:
    model = boosting.fit_boosted(d.train, loss="huber", trees=100, depth=3, rate=0.1, min_leaf=1, quantile=0.9, seed=seed)
    return model.predict(d.valid.select(KEY, "label", "features"))


def knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions from the ten nearest training movies, inverse-distance weighted."""
    return _valid_out(knn_of(design_from_tables(spark, data_dir)))


def approx_knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions from approximate nearest training movies (those in the nearest cells)."""
    return _valid_out(approx_knn_of(design_from_tables(spark, data_dir)))


def svr_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions of the RBF-kernel support-vector regressor."""
    return _valid_out(svr_of(design_from_tables(spark, data_dir)))


def boosted_trees_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions of gradient-boosted trees with the comparison's default settings."""
    return _valid_out(boosted_of(design_from_tables(spark, data_dir)))


def regression_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions of one fully grown regression tree."""
    return _valid_out(tree_of(design_from_tables(spark, data_dir)))


def mlp_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions of the (5, 2) ReLU network."""
    return _valid_out(mlp_of(design_from_tables(spark, data_dir)))


def huber_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions of gradient-boosted trees under Huber loss."""
    return _valid_out(huber_of(design_from_tables(spark, data_dir)))


MODELS = {"knn": knn_of, "svr": svr_of, "boosted": boosted_of, "tree": tree_of, "mlp": mlp_of}


def compare_models_of(d: Design) -> list[tuple]:
    n_train, n_valid = d.train.count(), d.valid.count()
    return [(name, n_train, n_valid, r2(fit(d))) for name, fit in MODELS.items()]


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation R^2 of the five candidate regressors on one split."""
    rows = compare_models_of(design_from_tables(spark, data_dir))
    return spark.createDataFrame(rows, "model string, n_train bigint, n_valid bigint, r2 double")


# ---------------------------------------------------------------- reduction

TUNED = dict(loss="squared", rate=0.1, depth=6, feature_share=0.1, min_leaf=3, trees=100)


def pca_boosted_of(d: Design, k: int = 17, seed: int = 0) -> list[tuple]:
    from reelstat.models.design import fit_scaler as fit_cols

    pca_model, _, _ = principal_components(d.train, len(d.names), d.scaler.mean, k)
    centred = d.frame.withColumn(
        "raw", array_to_vector(F.array(*[F.col(f"f{i}") - F.lit(m) for i, m in enumerate(d.scaler.mean)]))
    )
    projected = pca_model.transform(centred).withColumn("_p", vector_to_array("pcs"))
    kk = len(pca_model.explainedVariance)
    projected = materialize(projected.select(KEY, "label", "side", *[F.col("_p")[i].alias(f"f{i}") for i in range(kk)]))
    pscaler = fit_cols(projected.where(F.col("side") == "train"), [f"pc{i + 1}" for i in range(kk)])
    pframe = pscaler.vector(projected)
    out = []
    for variant, frame in (("pca", pframe), ("no_pca", d.frame)):
        model = boosting.fit_boosted(frame.where(F.col("side") == "train"), seed=seed, **TUNED)
        out.append((variant, r2(model.predict(frame.where(F.col("side") == "valid")))))
    return out


def pca_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned boosted trees on 17 principal components against the same model on all features."""
    rows = pca_boosted_of(design_from_tables(spark, data_dir))
    return spark.createDataFrame(rows, "variant string, r2 double")


# ---------------------------------------------------------------- feature importance

IMPORTANCE_SCHEMA = "feature string, r2 double, r2_shuffled double, importance double"


def shuffled_pairs(rows: DataFrame, seed: int, shuffles: int) -> DataFrame:
    """Every row of (label, x) once per shuffle, with the ``donor`` x that a random permutation gives it.

    Rows are ranked by one hash and donors by another, and equal ranks meet.
    Equal rows are numbered, so that their hashes differ.
    """
    copy = F.row_number().over(Window.partitionBy("x", "label").orderBy(F.lit(0)))
    rows = materialize(rows.select("label", "x", copy.alias("copy")))

    def ranked(order: int) -> DataFrame:
        hashed = rows.withColumn("hash", F.xxhash64(F.lit(seed), F.lit(order), "x", "label", "copy"))
        return hashed.join(dense_codes(hashed, "hash", "place"), "hash")

    donors = [ranked(s + 1).select("place", F.col("x").alias("donor"), F.lit(s).alias("shuffle")) for s in range(shuffles)]
    return ranked(0).select("place", "label", "x").join(reduce(DataFrame.unionByName, donors), "place")


def feature_importance_of(d: Design, model: boosting.Boosted, seed: int = 0, shuffles: int = 5) -> DataFrame:
    """How far the validation R^2 falls when one feature's values are shuffled, the model staying as it is."""
    spark = d.frame.sparkSession
    full = r2(model.predict(d.valid.select("label", "features")))
    pairs = materialize(shuffled_pairs(d.valid, seed, shuffles))
    one = pairs.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(len(d.names) - 1))))
    mixed = F.transform("x", lambda v, j: F.when(j == F.col("i"), F.get(F.col("donor"), j)).otherwise(v))
    changed = F.get(F.col("x"), F.col("i")) != F.get(F.col("donor"), F.col("i"))
    # Only rows whose value changes need a new prediction; the others keep their error.
    moved = one.where(changed).select("i", "label", F.col("x"), mixed.alias("mixed"))
    before = model.predict(moved.select("i", "label", "mixed", array_to_vector("x").alias("features"))).select(
        "i", "label", "mixed", F.col("prediction").alias("old")
    )
    after = model.predict(materialize(before).withColumn("features", array_to_vector("mixed")))
    error = (F.col("label") - F.col("prediction")) ** 2 - (F.col("label") - F.col("old")) ** 2
    added = {r["i"]: r["added"] for r in after.groupBy("i").agg(F.sum(error).alias("added")).collect()}
    total = d.valid.agg(F.var_pop("label") * F.count("*")).first()[0]
    rows = []
    for i, name in enumerate(d.names):
        fall = added.get(i, 0.0) / shuffles / total if full is not None else None
        rows.append((name, full, None if fall is None else full - fall, fall))
    return spark.createDataFrame(rows, IMPORTANCE_SCHEMA)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model features by what shuffling them costs the boosted trees in validation R^2."""
    d = design_from_tables(spark, data_dir)
    return feature_importance_of(d, fit_default_boosted(d))


# ---------------------------------------------------------------- tuning


TUNE_SCHEMA = (
    "loss string, learning_rate double, max_depth int, min_leaf int, feature_share double, "
    "cv_r2 double, best boolean, valid_r2 double"
)


def tune_of(d: Design, seed: int = 0, trees: int = tuning.TREES, out_dir: str | None = None) -> list[tuple]:
    """Rows of ``TUNE_SCHEMA``: every candidate's score on the training folds, and the best one's on the validation rows.

    The best model, fitted on all training rows, is saved in ``out_dir`` as ``best-model``.
    """
    spark = d.frame.sparkSession
    out_dir = out_dir or run_dir(spark, "tune_boosted_trees")
    rows = boosting.boosting_rows(d.train.withColumn("fold", splits.fold(F.col(KEY), seed)), fold="fold")
    scores, best, model = tuning.grid_search(rows, splits.FOLDS, trees=trees, seed=seed, folder=f"{out_dir}/trees")
    model.save(spark, f"{out_dir}/best-model")
    valid_r2 = r2(model.predict(d.valid))
    return [
        (c.loss, c.learning_rate, c.max_depth, c.min_leaf, c.feature_share, score, c == best, valid_r2 if c == best else None)
        for c, score in scores.items()
    ]


def tune_boosted_trees(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five-fold grid search of boosted-tree settings; the best model is kept in ``out_dir`` for scoring."""
    return spark.createDataFrame(tune_of(design_from_tables(spark, data_dir), out_dir=out_dir), TUNE_SCHEMA)


# ---------------------------------------------------------------- the whole study


def features_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """A feature table as the feature job wrote it: CSV with a header, genre flags as JSON text."""
    flags = F.from_json("genre_flags", "map<string,int>").alias("genre_flags")
    table = read_csv(spark, path, FEATURE_CSV_SCHEMA)
    return table.select(*[flags if c == "genre_flags" else c for c in table.columns])


def model_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model study from end to end, one row for each score.

    It compares five regressors, tunes boosted trees, and tries the tuned
    settings on principal components, all on one split of the feature table,
    which is read back from the CSV file that the feature job writes.
    """
    out_dir = out_dir or run_dir(spark, "model_report")
    feature_table(spark, data_dir, out_dir)
    d = design_of(features_from_csv(spark, f"{out_dir}/features"))
    rows = [("compare", model, None, "valid_r2", score) for model, _, _, score in compare_models_of(d)]
    tuned = next(row for row in tune_of(d, out_dir=out_dir) if row[6])
    setting = tuning.Candidate(*tuned[:5]).setting()
    rows += [("tune", "boosted", setting, "cv_r2", tuned[5]), ("tune", "boosted", setting, "valid_r2", tuned[7])]
    rows += [("pca", variant, None, "valid_r2", score) for variant, score in pca_boosted_of(d)]
    return spark.createDataFrame(rows, "stage string, model string, setting string, metric string, value double")
