"""Column expressions (``columns``) and NumPy pixel kernels (``pixels``)."""
