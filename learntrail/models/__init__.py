"""Training and inference for models that predict whether a user answers a question correctly."""
