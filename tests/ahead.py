"""Run the cases of a parametrized test concurrently.

Spark jobs on small inputs are mostly idle, so running several takes little longer than one.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest

MAX_CONCURRENT_CASES = 6


def precompute_cases(
    request: pytest.FixtureRequest, compute: Callable
) -> Iterator[Callable]:
    """Submit `compute` for every selected test case that uses the requesting fixture.

    Use with `yield from` in a fixture. The yielded callable takes a case's parameters and
    returns the result of `compute`, or re-raises its exception.
    """
    cases = [
        frozenset(item.callspec.params.items())
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_CASES)
    futures = {case: pool.submit(compute, **dict(case)) for case in cases}
    yield lambda **params: futures[frozenset(params.items())].result()
    pool.shutdown(cancel_futures=True)
