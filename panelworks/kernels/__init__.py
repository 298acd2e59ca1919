"""NumPy kernels that run inside Spark tasks, each on one bounded block of rows."""
