"""Learner queries: fit on the labelled windows, score out of fold and on the
unlabelled windows, and evaluate."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.functions import labels as L
from sensorspark.models import boosting as BOOST
from sensorspark.models import common as C
from sensorspark.models import forest as FOREST
from sensorspark.models import generative as GEN
from sensorspark.models import gradient as GRAD
from sensorspark.models import linear as LIN
from sensorspark.models import neighbors as NB
from sensorspark.models import perceptron as NET
from sensorspark.models import trees as TREES
from sensorspark.models.moments import grouped_moments
from sensorspark.operators import sequence, splits
from sensorspark.session import job_path, staged
from sensorspark.sources.tables import N_FEATURES, complete, windows


def _generative(spark: SparkSession, root: str, family: str) -> DataFrame:
    train = C.with_subject_folds(C.training_rows(spark, root)).persist()
    mom = grouped_moments(train, ["fold", "label"], full=GEN.FAMILIES[family][0])
    models = GEN.fold_models(mom, family)
    return C.score_by_fold(C.scoring_frame(train, C.test_rows(spark, root)), models)


def gaussian_nb(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian naive Bayes fitted on all labelled windows, scoring every
    complete unlabelled window."""
    train = C.training_rows(spark, root).withColumn("fold", F.lit(0))
    mom = grouped_moments(train, ["fold", "label"])
    models = {f: GEN.nb_proba(p) for f, p in GEN.fold_params(mom, "gaussian_nb").items()}
    frame = C.test_rows(spark, root).select(
        "window_id", F.lit(C.TEST_FOLD).alias("fold"), "features", F.lit("test").alias("scored"))
    return C.score_by_fold(frame, models).select("window_id", "prediction", "scores")


def linear_discriminant(spark: SparkSession, root: str) -> DataFrame:
    """Linear discriminant analysis, out of fold and on unlabelled windows."""
    return _generative(spark, root, "linear_discriminant")


def quadratic_discriminant(spark: SparkSession, root: str) -> DataFrame:
    """Quadratic discriminant analysis with shrunk class covariances."""
    return _generative(spark, root, "quadratic_discriminant")


def lagged_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid labelled windows with their features and those of the two
    previous windows of the volunteer; rows with any null or NaN input left
    out."""
    w = windows(spark, root)
    valid = w.where(L.valid_activity("activity"))
    ctx = sequence.context(valid, "subject_id", "window_id", lags=(1, 2), keep=("activity",))
    return ctx.where(complete(F.col("context"))).select(
        "window_id", "subject_id", L.cap("activity").alias("label"),
        F.col("context").alias("features"))


def confusion_long(pred: DataFrame, classes=None) -> DataFrame:
    """Counts per (label, prediction) over ``classes`` x ``classes``, zeros
    included.  The grid is built from the class list by ``explode``."""
    classes = classes or C.CLASSES
    spark = pred.sparkSession
    grid = (spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in classes])).alias("label"))
            .select("label", F.explode(F.array(*[F.lit(c) for c in classes])).alias("prediction")))
    counts = pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    return (grid.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def cv_confusion(spark: SparkSession, root: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Which activities does naive Bayes with two windows of history
    confuse?  Pooled out-of-fold confusion counts over ten stratified folds."""
    rows = lagged_training_rows(spark, root)
    folded = splits.stratified_folds(rows, "window_id", "label", k=k, repeats=1, seed=seed).drop("repeat")
    folded = folded.persist()
    mom = grouped_moments(folded, ["fold", "label"])
    models = GEN.fold_models(mom, "gaussian_nb")
    frame = folded.select("window_id", "fold", "features", F.lit("oof").alias("scored"))
    scored = C.score_by_fold(frame, {f: m for f, m in models.items() if f != C.TEST_FOLD})
    pred = scored.join(folded.select("window_id", "label"), "window_id")
    return confusion_long(pred)


# -- nearest neighbours -----------------------------------------------------

KNN_KS = [5, 10, 20, 30]


def _knn_sides(spark: SparkSession, root: str):
    train = C.training_rows(spark, root)
    test = C.test_rows(spark, root)
    ref = train.select(F.col("window_id").alias("rid"), F.col("label").alias("rlabel"), "features")
    query = test.select(F.col("window_id").alias("qid"), "features")
    return query, ref


def _nearest_labelled(spark: SparkSession, root: str, search, k: int) -> DataFrame:
    labelled = windows(spark, root).where(complete(F.col("features")))  # whatever their code
    query = C.test_rows(spark, root).select(F.col("window_id").alias("qid"), "features")
    ref = labelled.select(F.col("window_id").alias("rid"), F.lit(0).alias("rlabel"), "features")
    return search(query, ref, k).select(F.col("qid").alias("window_id"), F.col("rid").alias("neighbor_id"),
                                        F.col("rank").cast("int"), "distance")


def knn_join(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five nearest labelled windows of every unlabelled window by
    Euclidean distance over the 561 features (ties by smaller id)."""
    return _nearest_labelled(spark, root, NB.knn, k)


def approx_knn_join(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """About the five nearest labelled windows of every unlabelled window,
    from an inverted index over coarse cells; each query looks into a few."""
    return _nearest_labelled(spark, root, NB.approx_knn, k)


def knn_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Uniform nearest-neighbour votes at k = 5, 10, 20 and 30 from one
    search at the largest k."""
    query, ref = _knn_sides(spark, root)
    nb = NB.knn(query, ref, max(KNN_KS))
    v = NB.vote(nb, KNN_KS, C.CLASSES)
    return v.select(F.col("qid").alias("window_id"), "k", "prediction", "scores")


def grid_search(spark: SparkSession, root: str, k_folds: int = 10, seed: int = 42,
                model_path: str | None = None) -> DataFrame:
    """Choose k of the nearest-neighbour classifier by ten-fold accuracy,
    then save the chosen model (its reference rows and k)."""
    train = C.training_rows(spark, root)
    folded = splits.stratified_folds(train, "window_id", "label", k=k_folds, repeats=1,
                                     seed=seed).drop("repeat").persist()
    query = folded.select(F.col("window_id").alias("qid"), F.col("fold").alias("qgroup"), "features")
    ref = folded.select(F.col("window_id").alias("rid"), F.col("label").alias("rlabel"),
                        F.col("fold").alias("rgroup"), "features")
    nb = NB.knn(query, ref, max(KNN_KS), same_group=False)
    v = NB.vote(nb, KNN_KS, C.CLASSES).join(
        folded.select(F.col("window_id").alias("qid"), "fold", "label"), "qid")
    per_fold = v.groupBy("k", "fold").agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"))
    mean = per_fold.groupBy("k").agg(F.avg("acc").alias("mean_accuracy"))
    best = mean.orderBy(F.desc("mean_accuracy"), "k").limit(1).select(
        "k", F.lit(True).alias("chosen"))
    result = (mean.join(best, "k", "left")
              .select(F.col("k").cast("int"), "mean_accuracy",
                      F.coalesce("chosen", F.lit(False)).alias("chosen"))).persist()
    path = model_path or job_path(spark, "knn_model", source=root)
    chosen_k = result.where("chosen").first()
    if chosen_k is not None:
        (train.select("window_id", "label", "features").withColumn("k", F.lit(chosen_k["k"]))
         .write.mode("overwrite").parquet(path))
    return result


# -- forests and logistic regression -------------------------------------------

RF_TREES = 200
SEED = 42


def _nothing_to_fit(spark: SparkSession, train: DataFrame, schema: str) -> DataFrame | None:
    """An empty result when there is no complete training row to fit on."""
    return spark.createDataFrame([], schema) if train.isEmpty() else None


def logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial logistic regression minimising summed log-loss plus
    ||W||^2 / 2 (C = 1) on unstandardised features."""
    train = staged(C.with_subject_folds(C.training_rows(spark, root)), "logistic-folds")
    empty = _nothing_to_fit(spark, train, C.SCORE_SCHEMA)
    if empty is not None:
        return empty
    models = LIN.train_logistic(train, _folds(train), C.CLASSES)
    return C.score_by_fold(C.scoring_frame(train, C.test_rows(spark, root)), LIN.probabilities(models))


def _forests(train: DataFrame, test: DataFrame, draws, folds: list[int], trees: int):
    """Scores of the forests fitted on ``draws``, and the trees; ``folds`` names the fold each forest scores."""
    rows = _indexed(train.withColumn("draws", draws), "draws").withColumn("row", F.xxhash64("window_id"))
    table, tops, cuts = FOREST.fit(rows, len(folds), trees, seed=SEED)
    return FOREST.score(C.scoring_frame(train, test), table, tops, cuts, folds), table, tops, cuts


def random_forest(spark: SparkSession, root: str, model_path: str | None = None, trees: int = RF_TREES) -> DataFrame:
    """A forest of 200 entropy trees with square-root feature sampling and no
    depth limit; the full-data forest is saved."""
    train = staged(C.with_subject_folds(C.training_rows(spark, root)), "forest-folds")
    empty = _nothing_to_fit(spark, train, C.SCORE_SCHEMA)
    if empty is not None:
        return empty
    folds = [*_folds(train), C.TEST_FOLD]
    draws = F.array(*[(F.col("fold") != f).cast("int") for f in folds])
    out, table, tops, cuts = _forests(train, C.test_rows(spark, root), draws, folds, trees)
    FOREST.save(table.where(F.col("forest") == len(folds) - 1), tops, cuts,
                model_path or job_path(spark, "random_forest", source=root))
    return out


def bagging(spark: SparkSession, root: str, bags: int = 10, share: float = 0.9, trees: int = RF_TREES) -> DataFrame:
    """The baseline: mean class probabilities of ten forests, each fitted on
    its own 90% bootstrap sample."""
    train = staged(C.with_subject_folds(C.training_rows(spark, root)), "forest-folds")
    empty = _nothing_to_fit(spark, train, C.SCORE_SCHEMA)
    if empty is not None:
        return empty
    folds = [*_folds(train), C.TEST_FOLD]
    samples = reduce(DataFrame.unionByName, [
        splits.bootstrap_samples(train.where(F.col("fold") != f).select("window_id"), "window_id", bags, share, SEED)
        .select("window_id", (F.col("bag") + i * bags).alias("forest"), "count") for i, f in enumerate(folds)])
    drawn = samples.groupBy("window_id").agg(F.map_from_entries(F.collect_list(F.struct("forest", "count"))).alias("drawn"))
    counts = F.transform(F.sequence(F.lit(0), F.lit(len(folds) * bags - 1)),
                         lambda i: F.coalesce(F.try_element_at("drawn", i), F.lit(0)))
    # The rows lie as a merge needs them; with their features they are too many to broadcast.
    rows = staged(train.hint("merge").join(drawn, "window_id", "left"), "bagged-rows")
    return _forests(rows, C.test_rows(spark, root), counts, [f for f in folds for _ in range(bags)], trees)[0]


HIDDEN_UNITS = [1024, 2048, 1024]


def _indexed(train: DataFrame, *more: str) -> DataFrame:
    """Training rows with the place of their class in place of its code."""
    place = F.array_position(F.array(*[F.lit(c) for c in C.CLASSES]), F.col("label")) - 1
    return train.select("window_id", "features", place.cast("int").alias("label"), "fold", *more)


def _folds(train: DataFrame) -> list[int]:
    return sorted(r["fold"] for r in train.select("fold").distinct().collect())


def mlp(spark: SparkSession, root: str) -> DataFrame:
    """Perceptron with three hidden layers of rectifiers and seven softmax
    outputs, out of fold and on unlabelled windows."""
    train = staged(C.with_subject_folds(C.training_rows(spark, root)), "perceptron-folds")
    empty = _nothing_to_fit(spark, train, C.SCORE_SCHEMA)
    if empty is not None:
        return empty
    sizes = [N_FEATURES, *HIDDEN_UNITS, len(C.CLASSES)]
    weights = NET.train_folds(_indexed(train), _folds(train), sizes, seed=SEED)
    return C.score_by_fold(C.scoring_frame(train, C.test_rows(spark, root)),
                           {fold: NET.scorer(w, sizes) for fold, w in weights.items()})


# -- support vector machines ------------------------------------------------

SVM_STEPS = 300
N_LANDMARKS = 256


def _svm(train: DataFrame, test: DataFrame, featurize=None) -> DataFrame:
    models = LIN.train_folds(train, _folds(train), C.CLASSES, featurize=featurize, steps=SVM_STEPS)
    frame = C.scoring_frame(train, test)
    return C.score_by_fold(frame, LIN.margins(models, featurize), column="margins")


def linear_svm(spark: SparkSession, root: str) -> DataFrame:
    """One-against-rest linear SVM, hinge loss, C = 1, unstandardised
    features; margins in code order."""
    train = staged(C.with_subject_folds(C.training_rows(spark, root)), "svm-folds")
    empty = _nothing_to_fit(spark, train, C.SCORE_SCHEMA.replace("scores", "margins"))
    if empty is not None:
        return empty
    return _svm(train, C.test_rows(spark, root))


def kernel_svm(spark: SparkSession, root: str, n_landmarks: int = N_LANDMARKS) -> DataFrame:
    """RBF and cubic-polynomial SVMs (gamma 1/561) through a Nystroem map
    from a bounded seeded set of landmark windows."""
    train = staged(C.with_subject_folds(C.training_rows(spark, root)), "svm-folds")
    empty = _nothing_to_fit(spark, train, "kernel string, " + C.SCORE_SCHEMA.replace("scores", "margins"))
    if empty is not None:
        return empty
    test = C.test_rows(spark, root)
    marks = LIN.landmarks(train, n_landmarks)
    gamma = 1.0 / marks.shape[1]

    def fitted(name: str, kern) -> DataFrame:
        return _svm(train, test, LIN.nystroem(kern, marks)).select(
            F.lit(name).alias("kernel"), "window_id", "scored", "prediction", "margins")

    with ThreadPoolExecutor(2) as pool:  # the passes are short, so two models keep the cores busy
        rbf, poly = pool.map(fitted, ("rbf", "poly"), (LIN.rbf_kernel(gamma), LIN.poly_kernel(gamma, 3)))
    return rbf.unionByName(poly)


# -- boosted stumps ----------------------------------------------------------

BOOST_ROUNDS = 50


def adaboost(spark: SparkSession, root: str, rounds: int = BOOST_ROUNDS) -> DataFrame:
    """Fifty rounds of reweighted decision stumps with the real-valued
    multi-class SAMME update; scores are class probabilities."""
    train = C.with_subject_folds(C.training_rows(spark, root)).persist()
    empty = _nothing_to_fit(spark, train, C.SCORE_SCHEMA)
    if empty is not None:
        return empty
    idx = F.array_position(F.array(*[F.lit(c) for c in C.CLASSES]), F.col("label")) - 1
    frame = train.select("features", idx.cast("int").alias("label"), "fold")
    folds = sorted(r["fold"] for r in train.select("fold").distinct().collect())
    models, cuts = BOOST.train_folds(frame, folds, len(C.CLASSES), rounds)
    scorers = {f: BOOST.scorer(s, cuts, len(C.CLASSES)) for f, s in models.items()}
    return C.score_by_fold(C.scoring_frame(train, C.test_rows(spark, root)), scorers)


# -- gradient-boosted trees ---------------------------------------------------

GRADIENT_STAGES, GRADIENT_DEPTH, LEARNING_RATE = 50, 3, 0.1


def gradient_boosting(spark: SparkSession, root: str, stages: int = GRADIENT_STAGES) -> DataFrame:
    """Fifty stages of depth-3 trees at learning rate 0.1 on the multinomial
    loss, out of fold and on unlabelled windows."""
    train = staged(C.with_subject_folds(C.training_rows(spark, root)), "gradient-folds")
    empty = _nothing_to_fit(spark, train, C.SCORE_SCHEMA)
    if empty is not None:
        return empty
    models, cuts = GRAD.train_folds(_indexed(train), _folds(train), len(C.CLASSES), stages,
                                    GRADIENT_DEPTH, LEARNING_RATE)
    return C.score_by_fold(C.scoring_frame(train, C.test_rows(spark, root)),
                           {fold: GRAD.scorer(m, cuts) for fold, m in models.items()})


# -- small best-first trees --------------------------------------------------

# (max depth, max leaves, min rows per leaf) of the four small trees.
TREE_VARIANTS = [(5, 5, 10), (5, 10, 20), (10, 5, 10), (10, 10, 20)]


def _tree_leaves(frame: DataFrame, trees: dict, cuts) -> DataFrame:
    """Class and leaf of each row in each variant's tree for the row's fold."""
    fns = {key: TREES.predictor(t, cuts) for key, t in trees.items()}
    classes = np.asarray(C.CLASSES)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            out = []
            x_all = np.stack(pdf["features"].to_numpy()).astype(float)
            for fold, rows in pdf.groupby("fold").indices.items():
                for v in range(len(TREE_VARIANTS)):
                    fn = fns.get((v, int(fold)))
                    if fn is None:
                        continue
                    cls, leaf = fn(x_all[rows])
                    out.append(pd.DataFrame({
                        "variant": np.full(len(rows), v, dtype="int32"),
                        "window_id": pdf["window_id"].to_numpy()[rows],
                        "scored": pdf["scored"].to_numpy()[rows],
                        "prediction": classes[cls].astype("int32"),
                        "leaf": leaf.astype("int32")}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return frame.mapInPandas(run, TREE_SCHEMA)


TREE_SCHEMA = "variant int, window_id long, scored string, prediction int, leaf int"


def decision_tree(spark: SparkSession, root: str) -> DataFrame:
    """Four entropy trees grown best first under depth, leaf-count and
    minimum-leaf caps; each window gets its class and the 0-based id of the
    leaf it reaches, out of fold and on unlabelled windows."""
    train = staged(C.with_subject_folds(C.training_rows(spark, root)), "tree-folds")
    empty = _nothing_to_fit(spark, train, TREE_SCHEMA)
    if empty is not None:
        return empty
    trees, cuts = TREES.grow(_indexed(train), _folds(train), TREE_VARIANTS, len(C.CLASSES))
    return _tree_leaves(C.scoring_frame(train, C.test_rows(spark, root)), trees, cuts)


def decision_tree_leaf_paths(spark: SparkSession, root: str) -> DataFrame:
    """The leaf each window reaches in the four small trees fitted on all
    training windows, with the conditions that lead there from the root."""
    train = staged(C.training_rows(spark, root).withColumn("fold", F.lit(C.TEST_FOLD)), "tree-rows")
    path = "array<struct<feature:int,threshold:double,above:boolean>>"
    empty = _nothing_to_fit(spark, train, f"variant int, window_id long, leaf int, path {path}, "
                                          "n_train long, prediction int")
    if empty is not None:
        return empty
    trees, cuts = TREES.grow(_indexed(train), [], TREE_VARIANTS, len(C.CLASSES))
    leaves = spark.createDataFrame(
        [(v, leaf, conditions, n) for (v, _), tree in trees.items()
         for leaf, conditions, n in TREES.leaf_paths(tree, cuts)],
        f"variant int, leaf int, path {path}, n_train long")
    reached = _tree_leaves(C.scoring_frame(train, C.test_rows(spark, root)), trees, cuts)
    # One row per leaf: the variants' leaf caps bound the table.
    return reached.join(F.broadcast(leaves), ["variant", "leaf"]).select(
        "variant", "window_id", "leaf", "path", "n_train", "prediction")
