"""Structured Streaming jobs: file intake, continuous scoring and live
evaluation metrics, each restartable from its checkpoint."""
