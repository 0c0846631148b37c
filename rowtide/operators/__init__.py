"""DataFrame-to-DataFrame operators over change logs, snapshots and landed tables."""
