"""Evaluation metrics computed on DataFrames of model outputs.

The operators take plain columns: ``actual`` and ``predicted``, plus ``model``, ``stage``,
``family``, ``candidate_no``, ``fold``, ``example_id`` and ``output_id`` where needed. This lets
the same code evaluate both the logged outputs of earlier models and those of a training run.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    max_by,
    posexplode,
    row_number,
    sequence,
    signum,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from matchcast.functions.markets import (
    class_name,
    class_probabilities,
    predicted_class,
    has_complete_probabilities,
)
from matchcast.functions.numeric import finite_or_null, is_finite, ratio_or_zero
from matchcast.models.specs import BOOSTED, MATCH_OUTCOME, MODEL_SPECS, QualityGate
from matchcast.operators.frames import (
    map_values,
    create_local_dataframe,
    materialize_summary,
)
from matchcast.schemas import OUTCOME_CLASSES

CV_STAGE = "cv"
HOLDOUT_STAGE = "holdout"
EXPORTED_STAGE = "exported"

CANDIDATE_KEY = ["model", "family", "candidate_no"]
HISTOGRAM_BINS = 30
PARITY_TOLERANCE = 0.001
TOP_FEATURES = 10
# Log-scale bucket resolution for ROC AUC, which ranks within each band and then across bands.
BANDS_PER_LOG_UNIT = 4_096


def is_classifier_row() -> Column:
    return col("model") == MATCH_OUTCOME.name


def _has_finite_values() -> Column:
    return is_finite(col("actual")) & is_finite(col("predicted"))


def with_predicted_class(outputs: DataFrame) -> DataFrame:
    """Set ``predicted`` to the most probable class on classifier rows, to match regression rows.

    Invalid class labels become null, as do predictions without three finite probabilities.
    """
    actual = col("actual")
    probs = col("probabilities")
    is_classifier = is_classifier_row()
    top_class = when(
        has_complete_probabilities(probs), predicted_class(probs).cast("double")
    )
    return outputs.withColumns(
        {
            "actual": when(
                ~is_classifier | actual.isin(*range(len(OUTCOME_CLASSES))), actual
            ),
            "predicted": when(is_classifier, top_class).otherwise(col("predicted")),
        }
    )


def scores(
    df: DataFrame, group_by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute ``row_count``, ``skipped_rows``, ``mae``, ``rmse``, ``r2`` and ``accuracy`` by group.

    Rows without a finite ``actual`` and ``predicted`` are skipped. ``weight`` names an optional
    frequency weight column. If ``actual`` is constant, R2 is 1 for a perfect fit and 0 otherwise.
    """
    errors_df = df.select(
        *group_by,
        when(_has_finite_values(), col("actual").cast("double")).alias("label"),
        when(
            _has_finite_values(), (col("actual") - col("predicted")).cast("double")
        ).alias("error"),
        (col(weight) if weight else lit(1)).alias("copies"),
    )
    label = col("label")
    error = col("error")
    row_weight = col("copies")
    valid_count = zeroifnull(F.sum(when(label.isNotNull(), row_weight)))

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(value * row_weight), valid_count)

    mse = weighted_mean(error * error)
    variance = (
        weighted_mean(label * label) - weighted_mean(label) * weighted_mean(label)
        if weight
        else var_pop(label)
    )
    r2 = when(F.min(label) == F.max(label), (mse == 0).cast("double")).otherwise(
        1 - try_divide(mse, variance)
    )
    return errors_df.groupBy(*group_by).agg(
        valid_count.alias("row_count"),
        (zeroifnull(F.sum(row_weight)) - valid_count).alias("skipped_rows"),
        weighted_mean(F.abs(error)).alias("mae"),
        sqrt(mse).alias("rmse"),
        r2.alias("r2"),
        weighted_mean((error == 0).cast("int")).alias("accuracy"),
    )


def compute_regression_metrics(
    df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute MAE, RMSE and R2, with counts of the rows used and skipped."""
    return scores(df, group_by).drop("accuracy")


def roc_auc(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per group, with ``came_true`` as label and ``predicted`` as score.

    Ties count as half. Rows without a finite prediction or a label are skipped, and a group with
    only one class gets null. Equal predictions are aggregated before the shuffle, and the distinct
    predictions are bucketed into bands so that no task sorts more than one band.
    """
    predicted = col("predicted")
    is_positive = col("came_true")
    positives = col("hits")
    band = signum(predicted) * floor(log1p(F.abs(predicted)) * BANDS_PER_LOG_UNIT)

    def merge_buckets(
        buckets_df: DataFrame, keys: Sequence[str], order_by: str
    ) -> DataFrame:
        """Sum buckets per key, counting a win for each positive and lower-bucket negative pair."""
        negatives_below = F.sum("misses").over(
            Window.partitionBy(*keys).orderBy(order_by)
        ) - col("misses")
        ranked_df = buckets_df.withColumn(
            "wins", col("wins") + positives * negatives_below
        )
        return ranked_df.groupBy(*keys).agg(
            *(F.sum(c).alias(c) for c in ("hits", "misses", "wins"))
        )

    counts_df = (
        df.filter(is_finite(predicted))
        .groupBy(*group_by, "predicted")
        .agg(
            count_if(is_positive).cast("double").alias("hits"),
            count_if(~is_positive).alias("misses"),
        )
        .withColumns({"band": band, "wins": positives * col("misses") / 2})
    )
    totals_df = merge_buckets(
        merge_buckets(counts_df, [*group_by, "band"], "predicted"), group_by, "band"
    )
    return totals_df.select(
        *group_by, try_divide("wins", positives * col("misses")).alias("roc_auc")
    )


def compute_probability_metrics(outputs: DataFrame) -> DataFrame:
    """Measure calibration and discrimination of ``probabilities``, which accuracy does not show.

    Returns each class's observed frequency, mean probability, Brier score and one-vs-rest ROC AUC.
    Rows without a valid class label or three finite probabilities are skipped.
    """
    actual = col("actual")
    probs = col("probabilities")
    valid_df = outputs.filter(
        actual.isin(*range(len(OUTCOME_CLASSES))) & has_complete_probabilities(probs)
    )
    exploded_df = valid_df.select(
        actual, posexplode(probs).alias("place", "predicted")
    ).withColumns(
        {"label": class_name(col("place")), "came_true": actual == col("place")}
    )
    observed = col("came_true").cast("double")
    summary_df = exploded_df.groupBy("label").agg(
        F.count("*").alias("row_count"),
        avg(observed).alias("observed_share"),
        avg("predicted").alias("mean_probability"),
        avg((col("predicted") - observed) ** 2).alias("brier_score"),
    )
    return summary_df.join(roc_auc(exploded_df, ["label"]), "label")


def confusion_matrix(df: DataFrame) -> DataFrame:
    """Count rows for all nine pairs of actual and predicted class, including zero counts."""
    counts_df = (
        df.filter(_has_finite_values())
        .groupBy("actual", "predicted")
        .count()
        .select(
            class_name(col("actual").cast("int")),
            class_name(col("predicted").cast("int")),
            "count",
        )
    )
    zero_counts_df = create_local_dataframe(
        df.sparkSession,
        product(OUTCOME_CLASSES, OUTCOME_CLASSES, [0]),
        "actual_class string, predicted_class string, row_count bigint",
    )
    return (
        zero_counts_df.union(counts_df)
        .groupBy("actual_class", "predicted_class")
        .agg(F.sum("row_count").alias("row_count"))
    )


def classification_report(df: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1, macro and weighted averages, and accuracy."""
    actual = col("actual")
    predicted = col("predicted")

    def build_class_row(index: int, name: str) -> Column:
        support = count_if(actual == index)
        predicted_count = count_if(predicted == index)
        true_positives = count_if((actual == index) & (predicted == index))
        return struct(
            lit(name).alias("label"),
            support.alias("support"),
            ratio_or_zero(true_positives, predicted_count).alias("precision_score"),
            ratio_or_zero(true_positives, support).alias("recall_score"),
            ratio_or_zero(2 * true_positives, support + predicted_count).alias(
                "f1_score"
            ),
        ).alias(name)

    per_class_df = df.filter(_has_finite_values()).agg(
        *(build_class_row(index, name) for index, name in enumerate(OUTCOME_CLASSES)),
        ratio_or_zero(count_if(actual == predicted), F.count("*")).alias("accuracy"),
    )
    class_rows = [col(name) for name in OUTCOME_CLASSES]
    supports = [row["support"] for row in class_rows]

    def build_average_row(label: str, weights: Sequence[Column]) -> Column:
        def weighted_mean(metric: str) -> Column:
            total = sum(
                row[metric] * weight for row, weight in zip(class_rows, weights)
            )
            return ratio_or_zero(total, sum(weights)).alias(metric)

        return struct(
            lit(label).alias("label"),
            sum(supports).alias("support"),
            *map(weighted_mean, ("precision_score", "recall_score", "f1_score")),
        )

    average_rows = [
        build_average_row("macro", [lit(1)] * len(class_rows)),
        build_average_row("weighted", supports),
    ]
    return per_class_df.select(inline(array(*class_rows, *average_rows)), "accuracy")


def residual_histogram(df: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count each model's residuals (actual minus predicted) in equal-width bins.

    The last bin includes its upper edge. ``value_min`` and ``value_max`` span both the actual and
    predicted values, giving the axis range for an actual-vs-predicted plot.
    """
    residual = col("actual") - col("predicted")
    valid_df = df.filter(_has_finite_values()).select("model", "actual", "predicted")
    padding = when(F.min(residual) == F.max(residual), 0.5).otherwise(0.0)
    ranges_df = materialize_summary(
        valid_df.groupBy("model").agg(
            (F.min(residual) - padding).alias("low"),
            (F.max(residual) + padding).alias("high"),
            F.min(least("actual", "predicted")).alias("value_min"),
            F.max(greatest("actual", "predicted")).alias("value_max"),
        )
    )
    low = col("low")
    width = col("high") - col("low")
    bin_number = least(1 + floor(try_divide(bins * (residual - low), width)), lit(bins))
    counts_df = (
        valid_df.join(ranges_df, "model")
        .groupBy("model", bin_number.alias("bin"))
        .count()
    )
    return (
        ranges_df.withColumn("bin", explode(sequence(lit(1), lit(bins))))
        .join(counts_df, ["model", "bin"], "left")
        .select(
            "model",
            "bin",
            (low + (col("bin") - 1) * width / bins).alias("bin_low"),
            (low + col("bin") * width / bins).alias("bin_high"),
            zeroifnull("count").alias("row_count"),
            "value_min",
            "value_max",
        )
    )


def fold_scores(out_of_fold_df: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute ``scores`` per candidate and fold, with the model's tuning metric as ``score``."""
    keys = [*CANDIDATE_KEY, "fold"]
    tuning_metric = map_values(
        col("model"), {name: spec.metric for name, spec in MODEL_SPECS.items()}
    )
    score = map_values(
        col("metric"), {name: col(name) for name in ("mae", "r2", "accuracy")}
    )
    return (
        scores(
            out_of_fold_df.dropna(subset=keys).filter(_has_finite_values()),
            keys,
            weight,
        )
        .withColumn("metric", coalesce(tuning_metric, lit("mae")))
        .withColumn("score", score)
    )


def select_best_candidates(per_fold_df: DataFrame) -> DataFrame:
    """Compute each candidate's mean and stddev over ``fold_scores`` and flag each model's best.

    Means equal to nine decimal places tie. Ties go to boosted trees, then to earlier candidates.
    """
    rounded_score = F.round("mean_score", 9)
    rank_window = Window.partitionBy("model").orderBy(
        when(col("metric") == "mae", rounded_score)
        .otherwise(-rounded_score)
        .asc_nulls_last(),
        col("family") != BOOSTED,
        "family",
        "candidate_no",
    )
    return (
        per_fold_df.groupBy(*CANDIDATE_KEY, "metric")
        .agg(
            F.count("*").alias("folds"),
            avg("score").alias("mean_score"),
            stddev_pop("score").alias("std_score"),
        )
        .withColumn("is_selected", row_number().over(rank_window) == 1)
    )


def quality_gate(per_fold_df: DataFrame, gate: QualityGate) -> DataFrame:
    """Check whether each candidate's mean ``fold_scores`` meet both the R2 and MAE thresholds."""
    passed = (col("mean_r2") >= gate.min_r2) & (col("mean_mae") <= gate.max_mae)
    return (
        per_fold_df.groupBy(*CANDIDATE_KEY)
        .agg(
            F.count("*").alias("folds"),
            avg("r2").alias("mean_r2"),
            avg("mae").alias("mean_mae"),
        )
        .withColumn("passed", coalesce(passed, lit(False)))
    )


def compute_baseline_predictions(labels: DataFrame) -> DataFrame:
    """Return each model's mean ``actual``, or the classifier's majority class (lowest on a tie)."""
    is_classifier = is_classifier_row()
    per_class_df = labels.groupBy(
        "model", when(is_classifier, col("actual")).alias("class")
    ).agg(F.count("*").alias("examples"), F.sum("actual").alias("total"))
    majority_class = max_by("class", struct("examples", -col("class")))
    mean_label = F.sum("total") / F.sum("examples")
    return per_class_df.groupBy("model").agg(
        F.sum("examples").alias("train_examples"),
        when(is_classifier, majority_class)
        .otherwise(mean_label)
        .alias("baseline_value"),
    )


def compare_to_baselines(train_labels_df: DataFrame, holdout: DataFrame) -> DataFrame:
    """Compare each model on holdout with its constant from ``compute_baseline_predictions``."""
    is_classifier = is_classifier_row()
    actual = col("actual")

    def compute_score(prediction: Column) -> Column:
        is_correct = (prediction == actual).cast("double")
        return avg(
            when(is_classifier, is_correct).otherwise(F.abs(prediction - actual))
        )

    model_score = col("model_score")
    baseline_score = col("baseline_score")
    return (
        holdout.filter(_has_finite_values())
        .join(
            materialize_summary(compute_baseline_predictions(train_labels_df)), "model"
        )
        .groupBy("model", "train_examples", "baseline_value")
        .agg(
            F.count("*").alias("holdout_rows"),
            compute_score(col("baseline_value")).alias("baseline_score"),
            compute_score(col("predicted")).alias("model_score"),
        )
        .select(
            "model",
            when(is_classifier, "accuracy").otherwise("mae").alias("metric"),
            "train_examples",
            "holdout_rows",
            "baseline_value",
            "baseline_score",
            "model_score",
            when(is_classifier, model_score > baseline_score)
            .otherwise(model_score < baseline_score)
            .alias("beats_baseline"),
        )
    )


def get_training_labels(outputs: DataFrame) -> DataFrame:
    """Return the latest finite label for each model's cross-validation examples."""
    return (
        outputs.filter((col("stage") == CV_STAGE) & is_finite(col("actual")))
        .groupBy("model", "example_id")
        .agg(max_by("actual", "output_id").alias("actual"))
    )


def count_split_overlap(outputs: DataFrame) -> DataFrame:
    """Count each model's examples in the training set, in the holdout set and in both."""
    stage = col("stage")
    in_train = col("trained")
    in_holdout = col("held_out")
    return (
        outputs.filter(stage.isin(CV_STAGE, HOLDOUT_STAGE))
        .groupBy("model", "example_id")
        .agg(
            bool_or(stage == CV_STAGE).alias("trained"),
            bool_or(stage == HOLDOUT_STAGE).alias("held_out"),
        )
        .groupBy("model")
        .agg(
            count_if(in_train).alias("train_examples"),
            count_if(in_holdout).alias("holdout_examples"),
            count_if(in_train & in_holdout).alias("shared_examples"),
        )
        .withColumn("is_disjoint", col("shared_examples") == 0)
    )


def pair_logged_outputs(outputs: DataFrame) -> DataFrame:
    """Pair each example's latest holdout and exported outputs as arrays for ``parity``."""
    predicted = finite_or_null(col("predicted"))
    value_columns = [
        when(is_classifier_row(), probability)
        .otherwise(predicted)
        .alias(f"number_{index}")
        for index, probability in enumerate(class_probabilities(col("probabilities")))
    ]

    def get_latest_output(stage: str) -> Column:
        stage_output_id = when(col("stage") == stage, col("output_id"))
        return array(
            *(
                max_by(f"number_{index}", stage_output_id)
                for index in range(len(value_columns))
            )
        )

    return (
        outputs.filter(col("stage").isin(HOLDOUT_STAGE, EXPORTED_STAGE))
        .select("model", "example_id", "stage", "output_id", *value_columns)
        .groupBy("model", "example_id")
        .agg(
            get_latest_output(HOLDOUT_STAGE).alias("original"),
            get_latest_output(EXPORTED_STAGE).alias("copy"),
        )
    )


def parity(paired: DataFrame, tolerance: float = PARITY_TOLERANCE) -> DataFrame:
    """Check prediction parity between two scorers on the same examples, per model.

    ``original`` and ``copy`` are arrays of one or three values; a missing output is a null array or
    an array of nulls. A model passes if it has at least one pair, no example has an output from
    only one scorer, and no difference exceeds the tolerance.
    """
    has_original, has_copy = (is_finite(get(side, 0)) for side in ("original", "copy"))
    differences = (
        F.abs(get("original", index) - get("copy", index))
        for index in range(len(OUTCOME_CLASSES))
    )
    is_paired = has_original & has_copy
    all_paired = (col("pairs") > 0) & (col("unpaired") == 0)
    return (
        paired.groupBy("model")
        .agg(
            count_if(is_paired).alias("pairs"),
            count_if(has_original != has_copy).alias("unpaired"),
            F.max(when(is_paired, greatest(*differences))).alias("max_difference"),
        )
        .withColumn("passed", all_paired & (col("max_difference") <= tolerance))
    )


def all_passed(per_model_df: DataFrame) -> bool:
    """Return whether every model ``passed``. An empty DataFrame counts as a failure."""
    return bool(per_model_df.agg(bool_and("passed")).first()[0])


def rank_features(importances_df: DataFrame) -> DataFrame:
    """Add ``importance_rank`` within each model, breaking ties by training feature order."""
    rank_window = Window.partitionBy("model").orderBy(
        desc("importance"), "feature_no", "feature"
    )
    return importances_df.withColumn("importance_rank", row_number().over(rank_window))


def top_features(importances_df: DataFrame, count: int = TOP_FEATURES) -> DataFrame:
    """Return each model's ``count`` most important features."""
    return (
        rank_features(importances_df)
        .filter(col("importance_rank") <= count)
        .drop("feature_no")
    )
