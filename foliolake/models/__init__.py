"""Models trained on the snapshots. Training runs on Spark over all rows, without sampling."""
