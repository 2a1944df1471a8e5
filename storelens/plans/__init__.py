"""End-to-end batch jobs: the daily batch, warehouse merges and table layouts."""
