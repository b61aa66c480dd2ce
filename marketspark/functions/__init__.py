"""Column expressions and the NumPy kernels run inside grouped-map tasks."""
