"""MLlib pipelines for churn: preparation stages, training, scoring and explanation."""
