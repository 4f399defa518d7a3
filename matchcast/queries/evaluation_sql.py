"""DuckDB SQL for the evaluation queries."""

from matchcast.queries.markets_sql import (
    PREDICTED_CLASS,
    HAS_THREE_FINITE_PROBABILITIES,
)

_VALID_OUTPUTS = f"""(
    SELECT * REPLACE (if(model = 'match_outcome', {PREDICTED_CLASS}, predicted) AS predicted)
    FROM model_outputs
    WHERE if(model = 'match_outcome', actual IN (0, 1, 2) AND {HAS_THREE_FINITE_PROBABILITIES},
             isfinite(actual) AND isfinite(predicted))
)"""
_MAE = "avg(abs(actual - predicted))"
_MSE = "avg((actual - predicted) ** 2)"
_ACCURACY = "avg((actual = predicted)::INT)"
_R2 = (
    f"if(min(actual) = max(actual), ({_MSE} = 0)::DOUBLE, 1 - {_MSE} / var_pop(actual))"
)
_CLASSES = "(VALUES (0, 'HOME'), (1, 'DRAW'), (2, 'AWAY'))"
_FOLD_SCORES = f"""(
    SELECT model, family, candidate_no, {_MAE} AS mae, {_R2} AS r2, {_ACCURACY} AS accuracy
    FROM {_VALID_OUTPUTS}
    WHERE stage = 'cv' AND family IS NOT NULL AND candidate_no IS NOT NULL AND fold IS NOT NULL
    GROUP BY model, family, candidate_no, fold
)"""

REGRESSION_METRICS = f"""
SELECT model, count(actual) AS row_count, count(*) - count(actual) AS skipped_rows,
       {_MAE} AS mae, sqrt({_MSE}) AS rmse, {_R2} AS r2
FROM (SELECT output_id, model FROM model_outputs WHERE stage = 'holdout')
LEFT JOIN {_VALID_OUTPUTS} USING (output_id, model)
WHERE model <> 'match_outcome'
GROUP BY model
"""

CONFUSION_MATRIX = f"""
SELECT actual_class, predicted_class, count(output_id) AS row_count
FROM {_CLASSES} truth(actual, actual_class)
JOIN {_CLASSES} calls(predicted, predicted_class) ON true
LEFT JOIN (FROM {_VALID_OUTPUTS} WHERE model = 'match_outcome' AND stage = 'holdout')
    USING (actual, predicted)
GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH counts AS (
    SELECT label, sum(row_count) FILTER (actual_class = label) AS support,
           sum(row_count) FILTER (predicted_class = label) AS calls,
           sum(row_count) FILTER (actual_class = predicted_class) AS hits
    FROM {_CLASSES} classes(place, label)
    JOIN ({CONFUSION_MATRIX}) ON label IN (actual_class, predicted_class)
    GROUP BY label
), per_class AS (
    SELECT label, support, if(calls = 0, 0, hits / calls) AS p,
           if(support = 0, 0, hits / support) AS r, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM counts
)
SELECT label, support::BIGINT AS support, p AS precision_score, r AS recall_score, f AS f1_score,
       (SELECT sum(hits) / greatest(sum(support), 1) FROM counts) AS accuracy
FROM (
    FROM per_class
    UNION ALL SELECT 'macro', sum(support), avg(p), avg(r), avg(f) FROM per_class
    UNION ALL
    SELECT 'weighted', sum(support), sum(COLUMNS('^[prf]$') * support) / greatest(sum(support), 1)
    FROM per_class
)
"""

OUTCOME_PROBABILITY_QUALITY = f"""
WITH cases AS (
    SELECT label, probabilities[place + 1] AS chance, (actual = place)::INT AS hit,
           rank() OVER (PARTITION BY label ORDER BY chance)
               + (count(*) OVER (PARTITION BY label, chance) - 1) / 2 AS mean_rank
    FROM {_VALID_OUTPUTS} JOIN {_CLASSES} classes(place, label) ON true
    WHERE model = 'match_outcome' AND stage = 'holdout'
)
SELECT label, count(*) AS row_count, avg(hit) AS observed_share, avg(chance) AS mean_probability,
       avg((chance - hit) ** 2) AS brier_score,
       (avg(mean_rank) FILTER (hit = 1) - (sum(hit) + 1) / 2) / nullif(sum(1 - hit), 0) AS roc_auc
FROM cases GROUP BY label
"""

RESIDUAL_HISTOGRAM = f"""
WITH residuals AS (
    SELECT model, actual, predicted, actual - predicted AS r FROM {_VALID_OUTPUTS}
    WHERE stage = 'holdout' AND model <> 'match_outcome'
), ranges AS (
    SELECT model, min(r) - if(min(r) = max(r), 0.5, 0) AS lo,
           max(r) + if(min(r) = max(r), 0.5, 0) AS hi,
           least(min(actual), min(predicted)) AS value_min,
           greatest(max(actual), max(predicted)) AS value_max
    FROM residuals GROUP BY model
), counted AS (
    SELECT model, least(1 + floor(30 * (r - lo) / (hi - lo)), 30)::INT AS bin, count(*) AS found
    FROM residuals JOIN ranges USING (model) GROUP BY ALL
)
SELECT model, bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_low,
       lo + bin * (hi - lo) / 30 AS bin_high, coalesce(found, 0) AS row_count, value_min, value_max
FROM (SELECT *, unnest(range(1, 31))::INT AS bin FROM ranges) LEFT JOIN counted USING (model, bin)
"""

BEST_CANDIDATES = f"""
SELECT *, row_number() OVER (
              PARTITION BY model
              ORDER BY round(mean_score, 9) * if(metric = 'mae', 1, -1), family <> 'boosted',
                       family, candidate_no
          ) = 1 AS is_selected
FROM (
    SELECT model, family, candidate_no, metric, count(*) AS folds, avg(score) AS mean_score,
           stddev_pop(score) AS std_score
    FROM (
        SELECT *, CASE model WHEN 'match_outcome' THEN 'accuracy' WHEN 'player_sog' THEN 'r2'
                             ELSE 'mae' END AS metric,
               CASE metric WHEN 'accuracy' THEN accuracy WHEN 'r2' THEN r2 ELSE mae END AS score
        FROM {_FOLD_SCORES}
    )
    GROUP BY ALL
)
"""

PLAYER_QUALITY_GATE = f"""
SELECT family, candidate_no, count(*) AS folds, avg(r2) AS mean_r2, avg(mae) AS mean_mae,
       avg(r2) >= 0.26 AND avg(mae) <= 0.24 AS passed
FROM {_FOLD_SCORES} WHERE model = 'player_sog'
GROUP BY ALL
"""

NAIVE_BASELINES = f"""
WITH labels AS (
    SELECT model, arg_max(actual, output_id) AS label FROM model_outputs
    WHERE stage = 'cv' AND isfinite(actual) GROUP BY model, example_id
), baselines AS (
    SELECT model, count(*) AS train_examples,
           if(model = 'match_outcome', first(label ORDER BY frequency DESC, label), avg(label))
               AS baseline_value
    FROM (SELECT *, count(*) OVER (PARTITION BY model, label) AS frequency FROM labels)
    GROUP BY model
)
SELECT model, if(model = 'match_outcome', 'accuracy', 'mae') AS metric, train_examples,
       count(*) AS holdout_rows, baseline_value,
       if(metric = 'mae', avg(abs(actual - baseline_value)), avg((actual = baseline_value)::INT))
           AS baseline_score,
       if(metric = 'mae', {_MAE}, {_ACCURACY}) AS model_score,
       if(metric = 'mae', model_score < baseline_score, model_score > baseline_score)
           AS beats_baseline
FROM {_VALID_OUTPUTS} JOIN baselines USING (model)
WHERE stage = 'holdout'
GROUP BY model, train_examples, baseline_value
"""

SPLIT_OVERLAP = """
SELECT model, count(DISTINCT example_id) FILTER (stage = 'cv') AS train_examples,
       count(DISTINCT example_id) FILTER (stage = 'holdout') AS holdout_examples,
       train_examples + holdout_examples - count(DISTINCT example_id) AS shared_examples,
       shared_examples = 0 AS is_disjoint
FROM model_outputs WHERE stage IN ('cv', 'holdout')
GROUP BY model
"""

PREDICTION_PARITY = f"""
WITH newest AS (
    SELECT model, stage, example_id,
           CASE WHEN model = 'match_outcome' THEN if({HAS_THREE_FINITE_PROBABILITIES}, probabilities, NULL)
                WHEN isfinite(predicted) THEN [predicted] END AS numbers
    FROM model_outputs
    QUALIFY output_id = max(output_id) OVER (PARTITION BY model, stage, example_id)
), per_model AS (
    SELECT model, count(a[1] + b[1]) AS pairs,
           count(*) FILTER ((a IS NULL) <> (b IS NULL)) AS unpaired,
           max(greatest(abs(a[1] - b[1]), abs(a[2] - b[2]), abs(a[3] - b[3]))) AS max_difference,
           pairs > 0 AND unpaired = 0 AND max_difference <= 0.001 AS passed
    FROM (SELECT model, example_id, numbers AS a FROM newest WHERE stage = 'holdout')
    FULL JOIN (SELECT model, example_id, numbers AS b FROM newest WHERE stage = 'exported')
        USING (model, example_id)
    GROUP BY model
)
SELECT *, bool_and(passed) OVER () AS all_passed FROM per_model
"""

TOP_MODEL_FEATURES = """
SELECT model, feature, avg(abs(weight)) AS importance,
       row_number() OVER (
           PARTITION BY model ORDER BY importance DESC, min(feature_no), feature
       )::INT AS importance_rank
FROM model_terms WHERE feature <> 'intercept'
GROUP BY model, feature
QUALIFY importance_rank <= 10
"""
