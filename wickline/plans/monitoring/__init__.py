"""Data monitoring: inventories, quality and retention checks, drift detection, features, and their orchestration."""
