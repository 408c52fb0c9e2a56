"""Exact received text of each element of a page's `data` array.

Spark's JSON reader hands back nested values re-serialized (a float such as
14530331.79 comes back as 1.453033179E7). Where the record text itself is the
product, the elements are cut out of the body as received: the standard
library decoder walks the envelope and reports where each element starts and
ends. The walk returns null when a body is not a readable envelope, and callers
fall back to the parsed text.

Pages are large, so they go to Python a hundred at a time, as rows. An Arrow batch would
hold thousands of them, and a worker's memory would grow with the pages in its partition.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE = " \t\n\r"


def _skip(s: str, i: int) -> int:
    n = len(s)
    while i < n and s[i] in _SPACE:
        i += 1
    return i


def element_texts(body: str | None) -> list[str] | None:
    """Received text of every element of the top-level "data" array (empty
    when absent or not an array), or None when the body is not an object."""
    if body is None:
        return None
    dec = json.JSONDecoder()
    try:
        i = _skip(body, 0)
        if body[i] != "{":
            return None
        i = _skip(body, i + 1)
        if body[i] == "}":
            return []
        found: list[str] = []
        while True:
            key, i = dec.raw_decode(body, i)
            i = _skip(body, i)
            if body[i] != ":":
                return None
            i = _skip(body, i + 1)
            if key == "data" and body[i] == "[":
                items, i = [], _skip(body, i + 1)
                if body[i] == "]":
                    i += 1
                else:
                    while True:
                        _, j = dec.raw_decode(body, i)
                        items.append(body[i:j])
                        i = _skip(body, j)
                        if body[i] == ",":
                            i = _skip(body, i + 1)
                        elif body[i] == "]":
                            i += 1
                            break
                        else:
                            return None
                found = items
            else:
                _, i = dec.raw_decode(body, i)
            i = _skip(body, i)
            if body[i] == ",":
                i = _skip(body, i + 1)
            elif body[i] == "}":
                return found
            else:
                return None
    except (ValueError, IndexError):
        return None


data_element_texts = F.udf(element_texts, T.ArrayType(T.StringType()), useArrow=False)


# Ship this module by value so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
