"""Shared Spark session and source database fixtures."""

import pytest

from tests.awkward import write_edge_case_source, write_empty_source
from tests.support import (
    LARGE_TABLE_CONF,
    NO_CODEGEN_CONF,
    data_folder,
    local_session,
    session_with,
)


@pytest.fixture(scope="session")
def compiled():
    """A Spark session with code generation enabled, as in production."""
    return local_session()


@pytest.fixture(scope="session")
def spark(compiled):
    return session_with(compiled, NO_CODEGEN_CONF)


@pytest.fixture(scope="session")
def large(compiled):
    """A Spark session that forces small tables through the large-table code paths."""
    return session_with(compiled, NO_CODEGEN_CONF | LARGE_TABLE_CONF)


@pytest.fixture(scope="session")
def sample():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_edge_case_source(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_empty_source(tmp_path_factory.mktemp("empty"))
