SELECT model_version, coalesce(isfinite(classifier_metrics.accuracy), false) AND coalesce(isfinite(classifier_metrics.precision), false) AND coalesce(isfinite(classifier_metrics.recall), false) AND coalesce(isfinite(classifier_metrics.f1), false) AND coalesce(isfinite(classifier_metrics.roc_auc), false) AND coalesce(isfinite(regressor_metrics.mae), false) AND coalesce(isfinite(regressor_metrics.rmse), false) AND coalesce(isfinite(regressor_metrics.r2), false) AS all_finite FROM model_versions
