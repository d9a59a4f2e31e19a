"""DuckDB SQL reference queries for model evaluation."""

OUTCOME_COUNTS = """
    count(*) FILTER (label = 1 AND prob > 0.5) AS tp, count(*) FILTER (label = 0 AND prob > 0.5) AS fp,
    count(*) FILTER (label = 1 AND prob <= 0.5) AS fn, count(*) FILTER (label = 0 AND prob <= 0.5) AS tn"""

_SCORES = """
scores AS (
    SELECT DISTINCT *, (prob > 0.5)::INT AS pred FROM model_scores
    WHERE label IS NOT NULL AND prob IS NOT NULL),
classes AS (SELECT * FROM (VALUES (0, 'No Purchase'), (1, 'Purchase')) names (class, name))"""

_AUC_CTES = """
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model ORDER BY prob)
        + (count(*) OVER (PARTITION BY model, prob) - 1) / 2 AS mid_rank
    FROM scores),
areas AS (
    SELECT model, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
        (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM ranked GROUP BY model)"""


def divide_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


ROC_AUC = f"WITH {_SCORES}, {_AUC_CTES} SELECT * FROM areas"

MODEL_METRICS = f"""
WITH {_SCORES}, {_AUC_CTES},
counts AS (SELECT model, {OUTCOME_COUNTS}, avg((prob - label) ** 2) AS brier FROM scores GROUP BY model)
SELECT model, auc AS auc_roc, {divide_or_zero("2 * tp", "2 * tp + fp + fn")} AS f1,
    {divide_or_zero("tp", "tp + fp")} AS precision, {divide_or_zero("tp", "tp + fn")} AS recall,
    {divide_or_zero("tp * tn - fp * fn", "sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn))")} AS mcc,
    2 * (tp * tn - fp * fn) / nullif((tp + fp) * (fp + tn) + (tp + fn) * (fn + tn), 0) AS kappa, brier
FROM counts JOIN areas USING (model)"""

CONFUSION_MATRIX = f"""
WITH {_SCORES}
SELECT model, a.name AS actual, p.name AS predicted,
    count(*) FILTER (label = a.class AND pred = p.class) AS cases
FROM scores, classes a, classes p GROUP BY ALL"""

CLASS_REPORT = f"""
WITH {_SCORES},
per_class AS (
    SELECT model, name AS entry,
        coalesce(avg((label = class)::INT) FILTER (pred = class), 0) AS precision,
        coalesce(avg((pred = class)::INT) FILTER (label = class), 0) AS recall,
        {divide_or_zero('2 * "precision" * recall', '"precision" + recall')} AS f1,
        count(*) FILTER (label = class) AS support, avg((label = pred)::INT) AS accuracy
    FROM scores, classes GROUP BY model, name)
SELECT * FROM per_class
UNION ALL
SELECT model, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM per_class GROUP BY model
UNION ALL
SELECT model, 'weighted avg', wavg("precision", support), wavg(recall, support), wavg(f1, support),
    sum(support)::BIGINT, max(accuracy)
FROM per_class GROUP BY model"""

_THRESHOLD_STEPS = """
steps AS (
    SELECT step::INT AS step, if(step = 199, 0.99::DOUBLE, 0.01::DOUBLE + step * 0.98::DOUBLE / 199) AS threshold
    FROM range(200) numbers (step))"""

THRESHOLD_SWEEP = f"""
WITH {_SCORES}, {_THRESHOLD_STEPS}
SELECT model, step, threshold,
    count(*) FILTER (label = 1 AND prob >= threshold) AS tp,
    count(*) FILTER (label = 0 AND prob >= threshold) AS fp,
    count(*) FILTER (label = 1 AND prob < threshold) AS fn,
    {divide_or_zero("2 * tp", "2 * tp + fp + fn")} AS f1, {divide_or_zero("5 * tp", "5 * tp + 4 * fn + fp")} AS f2
FROM scores, steps GROUP BY model, step, threshold"""

BEST_THRESHOLDS = f"""
SELECT model, metric, step, threshold, score FROM ({THRESHOLD_SWEEP}) UNPIVOT (score FOR metric IN (f1, f2))
QUALIFY row_number() OVER (PARTITION BY model, metric ORDER BY score DESC, step) = 1"""

VALIDATE_THRESHOLDS = f"""
WITH {_SCORES}, {_THRESHOLD_STEPS},
dealt AS (SELECT *, (row_number() OVER (PARTITION BY model, label ORDER BY row_id) - 1) % 5 AS home FROM scores),
outcomes AS (
    SELECT model, fold::INT AS fold, own, step, threshold,
        count(*) FILTER ((home = fold) = own AND label = 1 AND prob >= threshold) AS tp,
        count(*) FILTER ((home = fold) = own AND label = 0 AND prob >= threshold) AS fp,
        count(*) FILTER ((home = fold) = own AND label = 1 AND prob < threshold) AS fn
    FROM dealt, steps, range(5) folds (fold), (VALUES (true), (false)) sides (own) GROUP BY ALL),
rated AS (
    SELECT *, {divide_or_zero("(1 + beta * beta) * tp", "(1 + beta * beta) * tp + beta * beta * fn + fp")} AS score
    FROM outcomes, (VALUES (0.5::DOUBLE), (1), (2)) betas (beta))
SELECT model, beta, fold, step, held.threshold, tuned.score AS tuned_score, held.tp, held.fp, held.fn,
    held.score AS held_out_score
FROM rated held JOIN rated tuned USING (model, beta, fold, step) WHERE held.own AND NOT tuned.own
QUALIFY row_number() OVER (PARTITION BY model, beta, fold ORDER BY tuned.score DESC, step) = 1"""

_CURVE_POINTS = """
levels AS (
    SELECT model, prob, sum(label) AS positives, sum(1 - label) AS negatives FROM scores GROUP BY ALL
    UNION ALL SELECT DISTINCT model, NULL, 0, 0 FROM scores),
points AS (
    SELECT model, row_number() OVER falling - 1 AS point, prob AS threshold,
        sum(positives) OVER falling AS tp, sum(positives) OVER (PARTITION BY model) AS all_positives,
        sum(negatives) OVER falling AS fp, sum(negatives) OVER (PARTITION BY model) AS all_negatives
    FROM levels WINDOW falling AS (PARTITION BY model ORDER BY prob DESC NULLS FIRST))"""

ROC_CURVE = f"""
WITH {_SCORES}, {_CURVE_POINTS}
SELECT model, point, threshold, fp / nullif(all_negatives, 0) AS fpr, tp / nullif(all_positives, 0) AS tpr
FROM points"""

PR_CURVE = f"""
WITH {_SCORES}, {_CURVE_POINTS},
rates AS (
    SELECT model, point, threshold, if(point = 0, 1, tp / (tp + fp)) AS precision,
        CASE WHEN point = 0 THEN 0 WHEN all_positives = 0 THEN 1 ELSE tp / all_positives END AS recall
    FROM points),
rises AS (SELECT *, recall - lag(recall) OVER (PARTITION BY model ORDER BY point) AS rise FROM rates)
SELECT * EXCLUDE (rise), sum("precision" * rise) OVER (PARTITION BY model) AS average_precision FROM rises"""

GAINS_BY_DECILE = f"""
WITH {_SCORES},
placed AS (
    SELECT model, label, rank() OVER (PARTITION BY model ORDER BY prob DESC) - 1 AS ahead,
        count(*) OVER (PARTITION BY model, prob) AS tied, count(*) OVER (PARTITION BY model) AS cases
    FROM scores)
SELECT model, decile::INT AS decile,
    avg(least(1, greatest(0, (decile * cases / 10 - ahead) / tied))) FILTER (label = 1) AS gain,
    gain * 10 / decile AS lift
FROM placed, range(1, 11) tenths (decile) GROUP BY model, decile"""

AUC_INTERVAL = f"""
WITH {_SCORES}, {_AUC_CTES},
placed AS (
    SELECT model, label, mid_rank - rank() OVER (PARTITION BY model, label ORDER BY prob)
        - (count(*) OVER (PARTITION BY model, label, prob) - 1) / 2 AS others_below
    FROM ranked)
SELECT model, auc,
    sqrt(var_samp(others_below / nullif(negatives, 0)) FILTER (label = 1) / positives
        + var_samp(others_below / nullif(positives, 0)) FILTER (label = 0) / negatives) AS std_error,
    if(std_error IS NULL, NULL, greatest(auc - 1.959964 * std_error, 0)) AS low,
    if(std_error IS NULL, NULL, least(auc + 1.959964 * std_error, 1)) AS high
FROM placed JOIN areas USING (model)
GROUP BY model, auc, positives, negatives"""

CALIBRATION = f"""
WITH {_SCORES}
SELECT model, len(list_filter(range(1, 10), lambda tenth: tenth / 10 < prob))::INT AS bin,
    count(*) AS cases, avg(prob) AS mean_prob, avg(label) AS positive_share
FROM scores GROUP BY 1, 2"""

# The chi-squared p-value is computed numerically as 2/pi times the integral of exp(-x / (2 sin^2 t)) from 0 to pi/2.
MCNEMAR = f"""
WITH {_SCORES},
verdicts AS (SELECT model, row_id, pred = label AS correct FROM scores),
pairs AS (
    SELECT a.model AS model_a, b.model AS model_b,
        count(*) FILTER (a.correct AND b.correct) AS both_right,
        count(*) FILTER (a.correct AND NOT b.correct) AS only_a,
        count(*) FILTER (b.correct AND NOT a.correct) AS only_b,
        count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong,
        (abs(only_a - only_b) - 1) ** 2 / nullif(only_a + only_b, 0) AS chi2
    FROM verdicts a JOIN verdicts b ON a.row_id = b.row_id AND a.model < b.model GROUP BY 1, 2),
tails AS (
    SELECT pairs.*, coalesce(avg(exp(-chi2 / (2 * sin((i + 0.5) * pi() / 40000) ** 2))), 1) AS tail
    FROM pairs, range(20000) strips (i) GROUP BY ALL)
SELECT * EXCLUDE (tail), round(tail, 4) AS p_value,
    CASE WHEN tail < 0.001 THEN '***' WHEN tail < 0.01 THEN '**' WHEN tail < 0.05 THEN '*' ELSE 'n.s.' END
        AS significance
FROM tails"""
