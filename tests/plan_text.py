"""The physical plan of a DataFrame as text."""

from __future__ import annotations

import contextlib
import io


def plan_of(df, mode: str = "formatted") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode=mode)
    return buffer.getvalue()
