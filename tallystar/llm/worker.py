"""What a Python worker keeps between tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_kept: dict[Hashable, Any] = {}


def keep(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` gives for ``key``: made once, then kept until this process is asked for another key.

    Spark hands the same Python workers to job after job. Tables and caches that
    each job left behind would add up, so only the last one's stay.
    """
    if key not in _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        _kept[key] = make()
    return _kept[key]
