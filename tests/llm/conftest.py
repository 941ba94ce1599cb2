import pytest

from tests.llm.corpora import (
    make_document,
    junk,
    make_edge_case_documents,
    prose,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_rows():
    """Return the edge-case documents plus 60 regular ones, of which every fifth is low-quality text."""
    regular_docs = [
        make_document(n, (prose if n % 5 else junk)(n), source=f"source {n % 4}")
        for n in range(60)
    ]
    return [*make_edge_case_documents(), *regular_docs]


@pytest.fixture(scope="session")
def odd_dir(spark, odd_rows, tmp_path_factory):
    labels = [(n, int(n % 5 > 0), int(n % 7 == 0)) for n in range(60)]
    labels += [
        labels[1],
        (None, 1, 1),
        (-1, None, None),
        (-2, 0, 0),
        (-4, 0, 0),
        (-4, 1, 1),
        (-5, 7, -1),
        (99, 1, 1),
    ]
    pages = [
        (1, None, None),
        (None, "http://a.org/", ""),
        (2, "", None),
        *[(3, "https://example.org/es/1", "")] * 2,
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), documents=odd_rows, labels=labels, pages=pages
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))
