"""Regressors: least squares, a single tree, bootstrap forests and feed-forward networks."""
