"""Reports, layer-building jobs, incremental refreshes and audits."""
