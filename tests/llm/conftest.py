import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, read_rows, write_corpus


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, sample_dir) -> str:
    """Write the sample corpus plus edge-case texts, which have negative IDs and null language and source."""
    tables = {
        name: read_rows(sample_dir, name)
        for name in ("documents", "labels", "benchmark")
    }
    tables["documents"] += list(enumerate(EDGE_CASE_TEXTS, start=-len(EDGE_CASE_TEXTS)))
    tables["labels"] += [(-1, None, None), (None, 1, 0), (10**9, 0, 0)]
    tables["benchmark"] += [(-1, None), (-2, ""), (-3, " ?! ")]
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)
