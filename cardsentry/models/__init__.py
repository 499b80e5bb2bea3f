"""Scoring and segmentation models that complement the rule-based checks."""
