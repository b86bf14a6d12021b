-- The ROC points other than those that are reached and left by the same step.
SELECT model_name, point_no, threshold, fpr, tpr
FROM $roc_comparison
WINDOW curve AS (PARTITION BY model_name ORDER BY point_no)
QUALIFY point_no <= 1
    OR lead(point_no) OVER curve IS NULL
    OR abs(lead(fpr) OVER curve - 2 * fpr + lag(fpr) OVER curve) > 1e-12
    OR abs(lead(tpr) OVER curve - 2 * tpr + lag(tpr) OVER curve) > 1e-12
