"""Vectorised kernels that run inside Spark tasks on rows that are already joined and bounded in size."""
