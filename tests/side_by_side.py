"""Running the cases of a parametrized test at the same time.

On tiny tables a job spends its time planning, on one core. Several fit into one session at once.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

N_THREADS = 5


def run_cases(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Call ``check`` for the ``name`` of each selected test that uses the requesting fixture.

    A test then asks for the ``result()`` under its name, which raises whatever its check raised.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = [item.callspec.params["name"] for item in tests]
    with ThreadPoolExecutor(N_THREADS) as pool:
        return {name: pool.submit(check, name) for name in reversed(names)}
