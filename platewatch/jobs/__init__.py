"""Jobs that write data: fetch, clean, load, replicate and publish. Each is safe to rerun after a failure."""
