"""Dotted field paths.

A path such as ``attributes.friendly_name`` names one step per dot. There is no
escape, wildcard or index syntax, so a key that itself contains a dot cannot be
reached and ``a[0]`` is the literal key ``a[0]``.
"""

from __future__ import annotations


def split_path(path: str) -> list[str]:
    """Split a dotted path into steps the way ``String.split("\\\\.")`` does.

    Empty steps in the middle are kept, trailing empty steps are dropped, and the
    empty path is a single empty step (so ``""`` looks up the key ``""``, while
    ``"."`` has no steps at all).
    """
    if path == "":
        return [""]
    steps = path.split(".")
    while steps and steps[-1] == "":
        steps.pop()
    return steps
