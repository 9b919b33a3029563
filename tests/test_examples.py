"""Test the named queries against hand-computed examples, independent of their SQL specifications."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from billsentry.plans.catalog import QUERIES
from tests.builders import write_tables
from tests.examples import Example, alerts, books, lines, series, upkeep

EXAMPLES = [
    example for topic in (series, books, upkeep, alerts) for example in topic.EXAMPLES
]


def as_text(value) -> str:
    return (
        ""
        if value is None
        else str(round(value, 4) if isinstance(value, float) else value)
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by query name."""
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(example: Example) -> list[str]:
        df = QUERIES[example.query](
            spark, write_tables(base_dir / example.query, **example.tables)
        )
        return [",".join(map(as_text, row)) for row in df.collect()]

    items = (item for item in request.session.items if item.module is request.module)
    selected_examples = [item.callspec.params["example"] for item in items]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        example.query: pool.submit(run_example, example)
        for example in selected_examples
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example.query)
def test_query_returns_expected_rows(results, example):
    assert sorted(results[example.query].result()) == sorted(lines(example.expected))
