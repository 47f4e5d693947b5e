"""Validation for keys, which are used as file and directory names."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.errors import UnsafeKeyError

# Rejection reasons, most severe first. The patterns behave the same in Python and Java.
_UNSAFE_KEY_PATTERNS = {
    "empty": r"\A(?![\s\S])",
    "path": r"[/\\]|\.\.",
    "pattern": r"[*?\[\]{}]",
    "hidden": r"\A[_.]",
}


def get_unsafe_key_reason(key: Column) -> Column:
    """Return ``empty``, ``path``, ``pattern`` or ``hidden`` for an unsafe key, otherwise null."""
    text = F.coalesce(key, F.lit(""))
    return F.coalesce(
        *(
            F.when(text.rlike(pattern), reason)
            for reason, pattern in _UNSAFE_KEY_PATTERNS.items()
        )
    )


def require_safe_key(key: str | None) -> str:
    """Return the key, or raise if it is empty, allows path traversal, is hidden or is a glob."""
    for reason, pattern in _UNSAFE_KEY_PATTERNS.items():
        if re.search(pattern, key or ""):
            raise UnsafeKeyError(f"{key!r} cannot be used as a key ({reason})")
    return key
