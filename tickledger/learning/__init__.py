"""Models trained on the full dataset on the cluster and applied as column expressions."""
