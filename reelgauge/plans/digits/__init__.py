"""Handwritten digit classification: image preprocessing, distributed training and scoring."""
