import pytest

from civicroster.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_feeds
from tests.builders import write_feeds
from tests.session import start_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("awkward"), **generate_edge_case_feeds())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def feeds_with(tmp_path_factory):
    """Return a factory that writes rows per feed to a new directory. Omitted feeds are empty."""
    return lambda **rows: write_feeds(tmp_path_factory.mktemp("feeds"), **rows)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
