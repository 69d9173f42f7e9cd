"""Reading physical plans through the public explain output."""

from __future__ import annotations

import contextlib
import io


def plan_text(df) -> str:
    """The formatted physical plan of ``df``."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
