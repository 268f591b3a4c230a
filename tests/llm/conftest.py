"""Shared corpus fixtures."""

from importlib.resources import files

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, read_sample_texts, write_corpus
from tests.support import data_folder


@pytest.fixture(scope="package")
def texts():
    """Texts from the smallest sample dataset, plus the edge cases."""
    return read_sample_texts(data_folder("sf0.001")) + EDGE_CASE_TEXTS


@pytest.fixture(scope="package")
def corpus(tmp_path_factory, texts):
    return write_corpus(tmp_path_factory.mktemp("corpus"), texts)


@pytest.fixture(scope="package")
def sql():
    return (
        lambda name: files("starmart.llm")
        .joinpath(f"{name}.sql")
        .read_text(encoding="utf-8")
    )
