"""Reading raw order lines and warehouse tables; writing and publishing snapshots."""
