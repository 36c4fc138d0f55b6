"""Cross-validation and searches over models, regularization strengths, class cutpoints and feature subsets."""
