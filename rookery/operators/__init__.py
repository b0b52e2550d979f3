"""DataFrame-to-DataFrame operators over the raw layer, the games table and statistics."""
