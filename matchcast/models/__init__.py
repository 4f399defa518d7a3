"""Features, training, tuning and persistence for the seven prediction models."""
