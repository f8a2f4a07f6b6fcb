"""DataFrame transformations for encoding, training, scoring and evaluation."""
