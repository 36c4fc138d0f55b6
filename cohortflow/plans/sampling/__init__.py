"""Train/test splits, cross-validation folds, sampling and oversampling of the cohort."""
