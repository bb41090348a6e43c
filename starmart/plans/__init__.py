"""Load plans: the jobs that modify a warehouse."""
