"""Training, tuning, persistence, scoring and explanation of credit default models."""
