"""Read-only reports on the feeds, the tree and the joined facts."""
