"""Models trained on the store. Each is fitted with aggregations, so no task holds an item's full training data."""
