"""Table building blocks: create, append, stage, swap, rename, drop, retype,
documentation, data tests, incremental loads and snapshots."""
