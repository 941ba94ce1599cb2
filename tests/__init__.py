import os

import pytest

# Spark tasks already use all cores, so extra NumPy threads would only cause contention.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
pytest.register_assert_rewrite("tests.support")
