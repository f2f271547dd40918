"""Read-only analyses of the gradebook and the feed."""
