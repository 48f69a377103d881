"""Machine learning jobs for scoring, segmentation, prediction, rule mining and name correction."""
