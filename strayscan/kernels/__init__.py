"""NumPy kernels that process one bounded batch of points at a time.

Points have shape (n_dims, n_points), matching Arrow's layout; centers have shape (n_centers, n_dims).
"""
