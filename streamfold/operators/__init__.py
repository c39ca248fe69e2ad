"""DataFrame operators: as-of and window joins, upserts, changelogs, stats."""
