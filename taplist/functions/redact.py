"""Masking of secret values in logged JSON bodies.

Bodies are schemaless JSON text, so the walk over objects and arrays runs as
an Arrow-batched pandas UDF: a small helper applied to each body.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Object keys whose values are replaced, compared after lower-casing the key.
SECRET_KEYS = frozenset(
    {"password", "confirmpassword", "token", "accesstoken", "refreshtoken", "authorization", "cookie"}
)
REDACTED = "[REDACTED]"

# One JSON token after white space: a string, a number, a literal or punctuation.
_TOKEN = re.compile(
    r'[ \t\n\r]*+(?:("(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+")'
    r"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)|(true|false|null)|([{}\[\],:]))"
)


def redact_text(text):
    """Mask secret members of JSON text; other text and null pass through unchanged.

    The text is walked token by token with a stack of open brackets, so depth
    has no limit.  Only masked values change: numbers, escapes, repeated keys and
    spacing stay as they were written.
    """
    if text is None:
        return None
    out, copied, pos, opened = [], 0, 0, []
    want, secret, masked = "value", False, None  # masked: start and depth of the value being replaced
    while token := _TOKEN.match(text, pos):
        start, pos = token.start(token.lastindex), token.end()
        mark = text[start]
        if mark == '"' and want in ("key", "key or }"):
            secret, want = json.loads(token[1]).lower() in SECRET_KEYS, ":"
            continue
        if mark == ":" and want == ":":
            want = "value"
            continue
        if mark == "," and want == "next":
            want = "key" if opened[-1] == "{" else "value"
            continue
        if want in ("value", "value or ]") and mark not in "}],:":
            if secret and masked is None:
                masked = start, len(opened)
            secret = False
            if mark in "{[":
                opened.append(mark)
                want = "key or }" if mark == "{" else "value or ]"
                continue
        elif mark in "}]" and opened and opened[-1] == ("{" if mark == "}" else "[") and (want == "next" or want.endswith(mark)):
            opened.pop()
        else:
            return text
        if masked and masked[1] == len(opened):
            out += text[copied : masked[0]], json.dumps(REDACTED)
            copied, masked = pos, None
        want = "next" if opened else "end"
    if want != "end" or text[pos:].strip(" \t\n\r"):
        return text
    return "".join(out) + text[copied:]


@pandas_udf(StringType())
def _redact_udf(bodies: pd.Series) -> pd.Series:
    return bodies.map(redact_text, na_action="ignore")


def redact(col: Column) -> Column:
    """Column expression: the body with secret values masked.

    Only bodies that hold a secret key's name, or an escape that could spell
    one, are sent to Python; nothing in the others can change.
    """
    may_change = F.lower(col).rlike("|".join([*sorted(SECRET_KEYS), r"\\u"]))
    return F.coalesce(_redact_udf(F.when(may_change, col)), col)
