"""DataFrame-to-DataFrame operators: features, sampling, transforms, metrics,
tree scoring and explanations, and request handling."""
