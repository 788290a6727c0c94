"""Multi-step jobs that modify a store."""
