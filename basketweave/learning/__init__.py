"""Models trained on basket data, each with utilities for evaluation on held-out data."""
