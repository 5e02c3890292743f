"""Storage layer: lake zones, keyed tables, the raw archive and manifests."""
