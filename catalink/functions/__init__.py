"""Column functions used inside the jobs: text, JSON, numbers, geometry, scores."""
