import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
for path in (REPO, os.path.join(REPO, "tests")):
    if path not in sys.path:
        sys.path.insert(0, path)


@pytest.fixture(scope="session")
def spark():
    from tagwave.session import build_session

    work = tempfile.mkdtemp(prefix="tagwave-tests-")
    session = build_session("local[8]", app_name="tagwave-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": work})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
