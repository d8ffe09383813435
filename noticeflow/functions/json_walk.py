"""Walking JSON records of any shape; the only Python that sees a record is this small helper."""

from __future__ import annotations

import json


class _Fields(dict):
    """An object's fields in document order; a repeated field keeps its last value, at its last place."""

    def __init__(self, pairs):
        super().__init__()
        for name, value in pairs:
            self.pop(name, None)
            self[name] = value


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse(text: str):
    """The record; ``ValueError`` for what is no valid JSON.  Numbers are not needed and become None."""
    try:
        return json.loads(text, object_pairs_hook=_Fields, parse_constant=_no_constant, parse_int=lambda _: None, parse_float=lambda _: None)
    except RecursionError:
        raise ValueError("nested too deeply") from None


def texts(record) -> list[tuple[str, str, str]]:
    """All texts of a record in document order as ``(kind, field, text)``.

    The kind is ``name`` for a field's name, ``value`` for a text that is the
    value of ``field``, and ``item`` for one that stands directly in an array.
    """
    out, left = [], [("item", "", record)]
    while left:
        kind, field, value = left.pop()
        if isinstance(value, str):
            out.append((kind, field, value))
        elif isinstance(value, dict):
            for name, inner in reversed(value.items()):
                left += [("value", name, inner), ("name", "", name)]
        elif isinstance(value, list):
            left += [("item", "", inner) for inner in reversed(value)]
    return out
