"""Message templates filled with column values.

A template is plain text with `{slot}` placeholders, e.g. `"{name}, see you at {title}"`.
`fill` turns it into one `concat` expression, so filling runs in generated code for
every row. `{{` and `}}` stand for literal braces.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_SLOT = re.compile(r"\{\{|\}\}|\{([A-Za-z_][A-Za-z0-9_]*)\}")


def fill(template: str, **slots: Column) -> Column:
    """The template as a Column, each `{slot}` replaced by its column (null counts as '')."""
    pieces: list[Column] = []
    pos = 0
    for m in _SLOT.finditer(template):
        if m.start() > pos:
            pieces.append(F.lit(template[pos:m.start()]))
        token = m.group(0)
        if token == "{{":
            pieces.append(F.lit("{"))
        elif token == "}}":
            pieces.append(F.lit("}"))
        else:
            name = m.group(1)
            if name not in slots:
                raise KeyError(f"template slot {name!r} has no value")
            pieces.append(F.coalesce(slots[name].cast("string"), F.lit("")))
        pos = m.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    return F.concat(*pieces) if pieces else F.lit("")
