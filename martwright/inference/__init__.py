"""Inference jobs for entity resolution, product classification and imputing missing measures."""
