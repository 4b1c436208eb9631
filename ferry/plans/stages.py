"""Named stages: an error raised while building or running a stage names the stage.

Spark runs all stages of a lazy plan at once, so an error says which expression failed, not in which stage.
``run_traced`` finds that out after a failure by running the stages one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame

T = TypeVar("T")


class StageError(RuntimeError):
    """A stage of a job failed; ``stage`` names it and the cause is chained."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


def run_stage(stage: str, fn: Callable[..., T], *args, **kwargs) -> T:
    """Call ``fn``; any exception is re-raised as ``StageError`` naming ``stage``."""
    try:
        return fn(*args, **kwargs)
    except StageError:
        raise
    except Exception as exc:
        raise StageError(stage, exc) from exc


Stage = tuple[str, Callable[[DataFrame], DataFrame]]


def apply_stages(df: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """``df`` through all stages, as one lazy plan."""
    for name, fn in stages:
        df = run_stage(name, fn, df)
    return df


def run_traced(df: DataFrame, stages: Sequence[Stage], action: Callable[[DataFrame], T]) -> T:
    """Run ``action``, such as a write, on ``df`` after all stages; an error names the stage whose rows fail.

    Only after a failure are the stages run one by one, from the input on and without writing anything, until one
    fails. If all succeed, the stage to blame is the action itself.
    """
    try:
        return action(apply_stages(df, stages))
    except StageError:
        raise
    except Exception as failure:
        for count, name in enumerate(["input", *[name for name, _ in stages]]):
            run_stage(name, lambda: apply_stages(df, stages[:count]).write.format("noop").mode("overwrite").save())
        raise StageError("output", failure) from failure
