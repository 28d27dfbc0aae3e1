"""End-to-end batch jobs, from input directories to persisted output. Each job is idempotent."""
