"""What a Python worker keeps from task to task."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

Model = TypeVar("Model")
_kept: dict[tuple, object] = {}


def worker_model(build: Callable[..., Model], *parts: Hashable) -> Model:
    """``build(*parts)``, made once and kept until this worker needs another model.

    Only one is held, whichever operator it belongs to: workers outlive the
    operators, and their models would add up.
    """
    key = (build, *parts)
    if key not in _kept:
        _kept.clear()
        _kept[key] = build(*parts)
    return _kept[key]
