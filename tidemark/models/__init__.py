"""Tree-based models, hyperparameter tuning, feature selection and stacking, built on MLlib."""
