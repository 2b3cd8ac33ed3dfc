"""Data sources: manifests, file stores, folders, workbooks and decoded tables."""
