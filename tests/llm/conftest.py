import os

import pytest

from brandreel.llm.queries import TOKENIZER_FILE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TURNS,
    EDGE_CASE_URLS,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    labels = [(doc_id, doc_id % 2, int(doc_id % 3 == 0)) for doc_id in range(15)]
    labels += [
        (15, None, None),
        (16, 1, 1),
        (16, 0, 0),
        (17, 7, 7),
        (None, 1, 1),
        (999, 1, 1),
    ]
    folder = tmp_path_factory.mktemp("odd") / "corpus [1]"
    return write_corpus(
        folder, EDGE_CASE_TEXTS, labels, EDGE_CASE_URLS, EDGE_CASE_TURNS
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
