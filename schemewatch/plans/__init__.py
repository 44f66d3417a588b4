"""Pipeline jobs. Each reads its inputs, writes its tables in a safe order and can be restarted with the same run ID."""
