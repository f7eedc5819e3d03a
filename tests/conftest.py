import os
import shutil
import tempfile

import pytest

from tunelake.session import build_session

LANDED_TABLES = ("track_pages", "artist_pages", "feature_records", "play_log", "track_catalogue")


def data_dir(name: str) -> str:
    """A folder of landed tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tunelake-tests-")
    session = build_session("local[4]", shuffle_partitions=8, app="tunelake-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()
    shutil.rmtree(scratch, ignore_errors=True)
