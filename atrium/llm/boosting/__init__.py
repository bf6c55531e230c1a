"""Gradient-boosted binary classifiers, trained in NumPy on a sample of bounded size."""
