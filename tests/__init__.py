"""Default OpenBLAS to one thread: the tests' many small matrix products are slower when threads compete with Spark."""

import os

os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
