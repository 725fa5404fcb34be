"""Multi-step batch jobs that store tables (loads, merges, publishing)."""
