"""Training, persistence and inference for motor health models."""
