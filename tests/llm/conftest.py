from __future__ import annotations

from pathlib import Path

import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS, generate_text, write_corpus

EDGE_CASE_ITEMS = [
    (1, None),
    (2, "..."),
    (10, "ÄRGER"),
    (9, "newsletter FOR more"),
    (9, "newsletter FOR more"),
    (9, "only in five"),
    (None, "without an id"),
    (3, f"{generate_text(7, 30)} interrupted {generate_text(8, 12)}"),
]


@pytest.fixture(scope="session")
def sample_corpus(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("awkward-corpus"), EDGE_CASE_DOCUMENTS, EDGE_CASE_ITEMS
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["sample_corpus", "awkward_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
