"""Models trained on historical events."""
