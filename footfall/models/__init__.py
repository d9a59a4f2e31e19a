"""Purchase classifiers, with model validation and hyperparameter tuning."""
