"""The trip-duration model: training set, regression tree, scoring and evaluation."""
