"""Named queries over a dataset folder and the jobs that write their results."""
