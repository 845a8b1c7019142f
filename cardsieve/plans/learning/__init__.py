"""Models trained on stored transactions and analyst verdicts."""
