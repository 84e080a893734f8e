"""Runtime utilities for jobs: shared storage, scratch space and size checks."""
