"""Shared fixtures for corpus directories."""

import pytest

from tests.llm.rows import make_edge_case_rows, generate_text, write_corpus


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Synthetic corpus with nulls in every column, duplicate rows and IDs, blank and huge texts."""
    langs = ("aa", "bb", None)
    sources = ("s", "T", None)
    base_docs = [
        (i, generate_text(i, 60), langs[i % 3], sources[i % 3]) for i in range(30)
    ]
    line = generate_text(40, 12)
    repetitive_doc = (40, f"{line}\n\n \n{line}\n{line}\r\n<b> & MIT-License")
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            *base_docs,
            repetitive_doc,
            (41, generate_text(3, 60).upper()),
            *make_edge_case_rows(100),
        ],
        labels=[
            (0, 1, 0),
            (0, 1, 0),
            (1, None, None),
            (None, 1, 1),
            (100, 0, 0),
            (999, 0, 1),
        ],
        benchmark=[
            *[(1, generate_text(5, 20))] * 2,
            (None, generate_text(6, 14)),
            (2, None),
            (3, "ONE"),
        ],
        pages=[(1,), (1,), (None, "http://a.net/es/", ""), (2, "://", "<link")],
        conversations=[
            (None,),
            (1, 0, "user", "hi"),
            (1, 0, "user", "hi"),
            (1, None, None, None),
        ],
        embeddings=[
            (1, [1, 0]),
            (1, [1, 0]),
            (None, [0, 2]),
            (2,),
            (3, [None, 1]),
            (4, [3, 3]),
        ],
    )


@pytest.fixture(params=["sample_dir", "odd_corpus"])
def any_corpus(request) -> str:
    return request.getfixturevalue(request.param)
