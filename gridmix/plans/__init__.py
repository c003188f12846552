"""Batch jobs that write: snapshots, history replacement, merges and forecast refreshes."""
