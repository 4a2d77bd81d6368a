"""Training, validation, tuning, persistence and inference for regression models."""
