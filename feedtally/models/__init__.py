"""Models that are trained on the feeds, saved to a warehouse and loaded from it for inference."""
