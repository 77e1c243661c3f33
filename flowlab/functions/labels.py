"""Collapse raw ground-truth label text into class names.

A raw label becomes ``bot`` if it contains a match of the bot pattern,
else ``normal`` for the normal pattern, else ``background`` for the
background pattern; otherwise the raw text passes through unchanged and forms
a class of its own. Patterns are regular expressions, matched case-sensitively
anywhere in the text. Each pattern is grouped as a whole, so an alternation
such as ``From-Botnet|To-Botnet`` counts for its class entirely. A blank
pattern, or one that matches the empty text, switches its class off.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default class patterns, tested in this order: (class name, pattern).
DEFAULT_CLASS_PATTERNS: tuple[tuple[str, str], ...] = (
    ("bot", "Bot"),
    ("normal", "Normal"),
    ("background", "Background"),
)


def usable_pattern(pattern: str | None) -> bool:
    """A pattern takes part unless it is blank or matches empty text."""
    if pattern is None or pattern.strip() == "":
        return False
    try:
        return re.search(pattern, "") is None
    except re.error:
        # Java syntax Python cannot read: let Spark judge it.
        return True


def collapse_label(label, patterns: Sequence[tuple[str, str | None]] = DEFAULT_CLASS_PATTERNS) -> Column:
    """Column expression giving the class name of a raw label (null stays null)."""
    c = F.col(label) if isinstance(label, str) else label
    expr = None
    for name, pattern in patterns:
        if not usable_pattern(pattern):
            continue
        cond = c.rlike(f"(?:{pattern})")
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return c if expr is None else expr.otherwise(c)


def class_patterns(bot: str | None = "Bot", normal: str | None = "Normal",
                   background: str | None = "Background") -> tuple[tuple[str, str | None], ...]:
    """Patterns in the fixed test order, as a caller configures them."""
    return (("bot", bot), ("normal", normal), ("background", background))
