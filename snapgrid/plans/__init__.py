"""Health-production jobs assembled from the generic operators."""
