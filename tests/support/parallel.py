"""Run parametrized test cases concurrently, since a single small Spark query leaves most cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_WORKERS = 4
_futures_by_check: dict[Callable, dict[str, Future]] = {}


def check_in_parallel(
    request: pytest.FixtureRequest, check_fn: Callable[[str], None]
) -> None:
    """Re-raise any exception from ``check_fn`` for this case's ``name`` parameter.

    The first case to run executes ``check_fn`` for all selected cases in a thread pool and caches the results.
    """
    if request.function not in _futures_by_check:
        cases = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.function is request.function
        ]
        with ThreadPoolExecutor(_WORKERS) as pool:
            _futures_by_check[request.function] = {
                name: pool.submit(check_fn, name) for name in cases
            }
    _futures_by_check[request.function][request.node.callspec.params["name"]].result()
