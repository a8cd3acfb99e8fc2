import os
from pathlib import Path

import pytest

from tests.llm.corpus import make_edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def large() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    regular_labels = [(i, 1, 0) for i in range(10, 40)]
    edge_case_labels = [
        (None, 0, 1),
        (50, 1, 0),
        (50, 1, 0),
        (51, None, None),
        (52, 0, 7),
        (53, 0, 0),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("awkward"),
        make_edge_case_rows(),
        regular_labels + edge_case_labels,
    )


@pytest.fixture(scope="session")
def nothing(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("nothing"), [])


@pytest.fixture(params=["medium", "awkward", "nothing"])
def corpus(request) -> str:
    """Return a corpus directory, parametrized over regular, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
