WITH latest AS (SELECT * FROM model_versions ORDER BY trained_at DESC, model_version DESC LIMIT 1),
one AS (SELECT 1 AS k)
SELECT coalesce(l.model_version, 'unversioned-phase-1') AS model_version, l.trained_at, l.training_rows, l.feedback_rows,
  l.classifier_metrics.accuracy AS accuracy, l.classifier_metrics.precision AS precision, l.classifier_metrics.recall AS recall,
  l.classifier_metrics.f1 AS f1, l.classifier_metrics.roc_auc AS roc_auc, l.regressor_metrics.mae AS mae,
  l.regressor_metrics.rmse AS rmse, l.regressor_metrics.r2 AS r2
FROM one LEFT JOIN latest l ON true
