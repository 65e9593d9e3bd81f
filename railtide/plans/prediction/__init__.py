"""Jobs that train delay models and generate predictions for dispatchers."""
