"""Model training jobs. Those with a holdout set store their evaluation metrics for it."""
