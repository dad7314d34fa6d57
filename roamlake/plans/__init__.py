"""End-to-end jobs: read a layer, build one DataFrame plan, replace partitions."""
