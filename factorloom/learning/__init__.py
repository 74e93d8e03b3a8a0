"""MLlib gradient-boosted tree classifier, model persistence and walk-forward evaluation."""
