"""SQL expression builders and numpy kernels.

``scalars``, ``scores``, ``paths`` and ``sensors`` build Spark SQL expressions. They take and return
SQL strings for use in ``selectExpr`` and ``where``, and support whole-stage code generation.
The other modules are small numpy kernels that operators run inside tasks.
"""
