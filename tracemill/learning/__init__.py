"""MLlib models trained on the trace. Each job returns its predictions alongside the ground truth."""
