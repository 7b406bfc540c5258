"""Text classifiers: feature extraction, training, persistence and scoring."""
