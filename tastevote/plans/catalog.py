"""Registry for looking up jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from tastevote.plans import (
    audience,
    calibrating,
    content,
    erasure,
    evaluation,
    experiments,
    exploration,
    ingestion,
    lookups,
    maintenance,
    predictions,
    recommendations,
    retraining,
    rivals,
    serving,
    splitting,
    streams,
    training,
)

_MODULES = (
    ingestion,
    exploration,
    splitting,
    training,
    retraining,
    calibrating,
    serving,
    lookups,
    predictions,
    recommendations,
    evaluation,
    experiments,
    maintenance,
    erasure,
    audience,
    content,
    rivals,
    streams,
)


def jobs() -> dict[str, Callable]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
