import os
import tempfile

import pytest

from invoicemart.session import build_session


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="invoicemart-tests-")
    session = build_session("local[4]", shuffle_partitions=8, app_name="invoicemart-tests", shared_dir=shared)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


@pytest.fixture(autouse=True)
def forget_cached_tables(spark):
    """A table that one test caches must not stand in for the scans of another."""
    yield
    spark.catalog.clearCache()
